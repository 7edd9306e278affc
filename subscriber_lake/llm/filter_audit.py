"""Audit of text filters: what each one removes, repeats or catches alone, in every order of applying them."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subscriber_lake.llm.text_batches import documents, per_text
from subscriber_lake.session import shared_dir

# Under 50 words; few distinct words; many capitals; markup-like symbols; same text as an earlier document.
FILTERS = "ABCDE"
COPY = 1 << FILTERS.index("E")
CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
SYMBOLS = b"#$%&*|"

AUDIT = ("part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, "
         "good_lost long, toxic_lost long, shapley long")


def text_failures(text: str) -> tuple[int, bytes]:
    """The filters A to D that a text fails, as bits, and the text's SHA-256."""
    data = text.encode()
    words = data.split()  # bytes are split at ASCII white space only
    fails = (
        len(words) < 50,
        100 * len(set(words)) < 65 * len(words),
        100 * (len(data) - len(data.translate(None, CAPITALS))) > 5 * len(text),
        len(data.translate(None, SYMBOLS)) < len(data),
    )
    return sum(1 << i for i, failed in enumerate(fails) if failed), hashlib.sha256(data).digest()


def adjacent_swaps(n: int) -> Iterator[int]:
    """Places whose swap with the next one, done in turn, leads through all orders of ``n`` items once."""
    if n < 2:
        return
    for turn, swap in enumerate([*adjacent_swaps(n - 1), None]):
        back = turn % 2 == 0  # the last item moves to the front, then to the end again
        yield from range(n - 2, -1, -1) if back else range(n - 1)
        if swap is not None:
            yield swap + back


class FailureDiagram:
    """Documents counted by failure mask, as a decision diagram with one filter per level.

    A node divides its documents into those that pass and those that fail
    its level's filter; nodes with equal branches are one node.  ``counts``
    holds, level by level, the sum of the counts below each node, so what a
    filter removes is read off one branch.
    """

    def __init__(self, masks: dict[int, tuple[int, ...]], filters: int):
        self.order = list(range(filters))
        width = len(next(iter(masks.values())))
        known: list[dict] = [{} for _ in range(filters + 1)]

        def node(level: int, mask: int) -> int:
            if level == filters:
                key = masks.get(mask, (0,) * width)
            else:
                key = node(level + 1, mask), node(level + 1, mask | 1 << level)
            return known[level].setdefault(key, len(known[level]))

        node(0, 0)
        self.levels = [list(k) for k in known[:-1]]
        self.counts = [np.array([*known[-1]], np.int64)]
        for branches in reversed(self.levels):
            self.counts.insert(0, self._sums(branches, self.counts[0]))

    @staticmethod
    def _sums(branches: list[tuple[int, int]], below: np.ndarray) -> np.ndarray:
        return below[[p for p, _ in branches]] + below[[f for _, f in branches]]

    def swap(self, level: int) -> None:
        """Exchange the filters of ``level`` and the next one; all other levels stay as they are."""
        below, joined = self.levels[level + 1], {}

        def node(passed: int, failed: int) -> int:
            return joined.setdefault((passed, failed), len(joined))

        self.levels[level] = [(node(below[p][0], below[f][0]), node(below[p][1], below[f][1]))
                              for p, f in self.levels[level]]
        self.levels[level + 1] = list(joined)
        self.counts[level + 1] = self._sums(self.levels[level + 1], self.counts[level + 2])
        self.order[level:level + 2] = self.order[level + 1], self.order[level]

    def steps(self) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """Along the path of documents that pass everything: each filter, with the counts kept, removed and
        failing this filter alone."""
        node = 0
        for level, name in enumerate(self.order):
            node, alone = self.levels[level][node]
            removed = self.counts[level + 1][alone]
            for below in self.levels[level + 1:]:
                alone = below[alone][0]
            yield name, self.counts[level + 1][node], removed, self.counts[-1][alone]


def audit_part(part: str, masks: dict[int, tuple[int, int, int]], filters: str = FILTERS) -> list[tuple]:
    """Audit rows of one part, for all orders; ``masks`` maps a failure mask to its documents, good and toxic ones."""
    failing = [sum(c[0] for mask, c in masks.items() if mask >> i & 1) for i in range(len(filters))]
    shapley = [0] * len(filters)
    diagram, rows = FailureDiagram(masks, len(filters)), []
    for swap in [None, *adjacent_swaps(len(filters))]:
        if swap is not None:
            diagram.swap(swap)
        order = "".join(filters[i] for i in diagram.order)
        for step, (i, kept, removed, alone) in enumerate(diagram.steps(), 1):
            shapley[i] += int(removed[0])
            rows.append((i, part, order, step, int(kept[0]), int(removed[0]), failing[i] - int(removed[0]),
                         int(alone[0]), int(removed[1]), int(removed[2])))
    return [(*row, shapley[i]) for i, *row in rows]


def failure_counts(df: DataFrame, labels: DataFrame, id_col: str, text_col: str, part_col: str) -> DataFrame:
    """Documents, good and toxic ones per ``part`` and failure ``mask``.

    Equal texts fail A to D alike, so copies are settled by counting: every
    document counts as a copy, and the first of each text is taken back.
    Only digests are shuffled, and a text with very many copies is reduced
    to one row by each task beforehand.
    """
    shared_dir(df.sparkSession)
    known = labels.groupBy(F.col(id_col).alias("id")).agg(
        F.max((F.col("quality") == 1).cast("long")).alias("good"), F.max((F.col("toxic") == 1).cast("long")).alias("toxic"))
    found = per_text(lambda: text_failures, "mask int, digest binary")(F.col(text_col)).alias("found")
    marked = df.select(F.col(id_col).alias("id"), F.coalesce(F.col(part_col).cast("string"), F.lit("")).alias("part"), found)
    rows = marked.join(known, "id", "left").select(
        "id", "part", "found.mask", "found.digest", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("good", "toxic")]).checkpoint()
    values = ["part", "mask", "good", "toxic"]
    first = rows.groupBy("digest").agg(F.min(F.struct(F.col("id").isNull(), "id", *values)).alias("first"))
    copy = F.col("mask").bitwiseOR(F.lit(COPY)).alias("mask")
    firsts = first.select(*[f"first.{c}" for c in values]).select(F.explode(F.array(F.lit(-1), F.lit(1))).alias("n"), *values)
    signed = rows.select(F.lit(1).alias("n"), "part", copy, "good", "toxic").unionByName(
        firsts.withColumn("mask", F.when(F.col("n") < 0, copy).otherwise(F.col("mask"))))
    return signed.groupBy("part", "mask").agg(
        F.sum("n").alias("docs"), *[F.sum(F.col("n") * F.col(c)).alias(c) for c in ("good", "toxic")])


def audit_filters(df: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  part_col: str = "source") -> DataFrame:
    """Apply the five filters of ``FILTERS`` to each part of a corpus in all 120 orders.

    One row per part, order and step: documents ``kept`` after the step,
    ``removed`` by it, ``redundant`` (failing its filter but removed earlier)
    and ``unique_fails`` (failing no other filter), the good and toxic
    documents it removes, and ``shapley``, the filter's removals summed over
    all orders.  ``labels`` marks documents as good (``quality`` 1) or toxic
    (``toxic`` 1).

    A NULL text counts as empty and a NULL part as the empty string.  Of
    equal texts the one with the smallest id passes filter E (one only, if
    rows repeat; a NULL id comes last).  A document with several labels has
    the worst and the best of them.  An empty table gives no rows.
    """

    def audit(key: tuple, counts: pa.Table) -> pa.Table:
        columns = [counts[c].to_pylist() for c in ("mask", "docs", "good", "toxic")]
        rows = audit_part(key[0].as_py(), {mask: tuple(c) for mask, *c in zip(*columns, strict=True)})
        names = [f.split()[0] for f in AUDIT.split(", ")]
        types = [pa.string(), pa.string(), pa.int32(), *[pa.int64()] * 7]
        return pa.table([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names)

    return failure_counts(df, labels, id_col, text_col, part_col).groupBy("part").applyInArrow(audit, AUDIT)


def document_filter_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Audit of the five filters over all documents, per source."""
    return audit_filters(documents(spark, folder), spark.read.parquet(f"{folder.rstrip('/')}/labels.parquet"))
