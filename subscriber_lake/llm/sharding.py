"""Reproducible global shuffle of documents into shards of equal row counts."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subscriber_lake.llm.text_batches import documents
from subscriber_lake.operators.merge import assign_surrogate_keys

ROUNDS = 6


class Permutation:
    """A keyed permutation of the numbers 0 to ``size`` - 1 that needs no table.

    A Feistel network permutes the numbers of an even count of bits; a result
    of ``size`` or more is sent through it again until it falls in range.
    """

    def __init__(self, size: int, seed: int):
        self.size = size
        self.half = np.uint64(max(1, (max(size - 1, 1).bit_length() + 1) // 2))
        self.mask = np.uint64((1 << int(self.half)) - 1)
        self.keys = [np.uint64((seed * 0x9E3779B97F4A7C15 + (i + 1) * 0xD1B54A32D192ED03) % (1 << 64))
                     for i in range(ROUNDS)]

    def _mix(self, x: np.ndarray, key: np.uint64) -> np.ndarray:
        x = (x + key) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
        return (x ^ (x >> np.uint64(32))) & self.mask

    def _once(self, x: np.ndarray, forward: bool) -> np.ndarray:
        left, right = x >> self.half, x & self.mask
        for key in self.keys if forward else self.keys[::-1]:
            if forward:
                left, right = right, left ^ self._mix(right, key)
            else:
                left, right = right ^ self._mix(left, key), left
        return (left << self.half) | right

    def _walk(self, numbers: np.ndarray, forward: bool) -> np.ndarray:
        out = self._once(np.asarray(numbers).astype(np.uint64), forward)
        while (outside := out >= self.size).any():
            out[outside] = self._once(out[outside], forward)
        return out.astype(np.int64)

    def place(self, numbers: np.ndarray) -> np.ndarray:
        """Shuffled position of each row number."""
        return self._walk(numbers, True)

    def row(self, positions: np.ndarray) -> np.ndarray:
        """Row number at each shuffled position, the inverse of ``place``."""
        return self._walk(positions, False)


def assign_shards(df: DataFrame, shards: int, order: list[str], seed: int = 0) -> DataFrame:
    """Add ``row_number``, ``shard`` and ``slot`` to every row of ``df``.

    Rows are numbered from 0 by ``order`` without a single-task sort; the
    keyed permutation gives each number its place in the shuffle, dealt to
    the shards in turn.  Shard sizes differ by at most one row, slots run
    from 0 without gaps, and ``Permutation.row`` finds the row of any shard
    and slot.  The same rows, order and seed always give the same result.
    Rows that are equal in ``order`` get neighbouring numbers in no defined
    order; NULLs come first; an empty table gives no rows.  Columns of those
    three names are replaced.
    """
    df = df.drop("row_number", "shard", "slot")
    numbered = assign_surrogate_keys(df, -1, order, "row_number")
    size = df.count()

    @F.pandas_udf("long")
    def place(numbers: pd.Series) -> pd.Series:
        return pd.Series(Permutation(size, seed).place(numbers.to_numpy()))

    placed = numbered.withColumn("__place", place("row_number"))
    return placed.select(*df.columns, "row_number", F.pmod("__place", F.lit(shards)).cast("int").alias("shard"),
                         F.floor(F.col("__place") / shards).cast("long").alias("slot"))


def document_shards(spark: SparkSession, folder: str, shards: int = 24) -> DataFrame:
    """All documents dealt to ``shards`` shards of equal row counts; only ids, sizes and checksums are shuffled."""
    text = F.coalesce("text", F.lit(""))
    sized = documents(spark, folder).select(
        "doc_id", (F.octet_length(text) + F.lit(8)).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"))
    placed = assign_shards(sized, shards, ["doc_id", "text_crc32", "size"])
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))
