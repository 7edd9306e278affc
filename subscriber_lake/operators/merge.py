"""Keyed writes that Parquet lacks: last-wins upsert, replace-merge, new members, surrogate keys.

Each function returns the new table as a DataFrame; the caller writes it to a
new folder.  Keys are matched with shuffles on the key only, hot keys are
reduced before any shuffle, and nothing is collected to the driver.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from subscriber_lake.operators.joins import anti_join_null_safe, many_keys
from subscriber_lake.session import shared_dir


def gathered(df: DataFrame, *keys: str) -> DataFrame:
    """The rows of ``df`` dealt by ``keys`` into partitions of about even size.

    A small file can hold millions of lines, and a task that aggregates whole
    rows keeps all of its own in memory.  Here Spark sizes the partitions by
    their data and splits one that a frequent key makes too large, so
    aggregates by ``keys`` after it take the same memory for a table of any
    size, and leave about one row per key to shuffle.
    """
    # By a hash that Spark does not know to follow the keys: it may only split partitions when no later step relies on them.
    return df.withColumn("__gather", F.xxhash64(*keys)).hint("rebalance", F.col("__gather")).drop("__gather")


def latest_per_key(df: DataFrame, key: str, order: list[str]) -> DataFrame:
    """One row per non-NULL ``key``: the row that is last in ``order``.

    Aggregates ``max_by(struct(row), struct(order))``: each task keeps one
    candidate per key before the shuffle, so a key holding a third of all
    rows still moves one row per task.
    """
    others = [c for c in df.columns if c != key]
    return (df.where(F.col(key).isNotNull())
            .groupBy(key)
            .agg(F.max_by(F.struct(*others), F.struct(*order)).alias("__r"))
            .select(key, *[F.col(f"__r.{c}").alias(c) for c in others]))


CHUNK_ROWS = 250_000  # what a task looks at together, some 50 MB of feed lines


def without_overtaken(df: DataFrame, key: str, order: list[str]) -> DataFrame:
    """``df`` without most rows that are followed, in ``order``, by another one of the same ``key``.

    Each task looks at a few rows at a time, so it takes the same memory for a
    file of any size, and a key on very many rows leaves only a few of them to
    shuffle.  Rows with a NULL key all stay.
    """
    def last_rows(rows: pa.Table) -> list[pa.RecordBatch]:
        rows = rows.combine_chunks()
        by = pc.sort_indices(rows, sort_keys=[(c, "ascending") for c in (key, *order)], null_placement="at_start")
        keys = rows[key].take(by)
        last = pc.fill_null(pc.not_equal(keys[:-1], keys[1:]), True).combine_chunks()
        kept = by.filter(pa.concat_arrays([last, pa.array([True])]))
        return rows.take(kept.sort()).to_batches()  # in file order, neighbours are alike and take less room in a shuffle

    def by_chunk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, count = [], 0
        for batch in batches:
            held.append(batch)
            count += len(batch)
            if count >= CHUNK_ROWS:
                yield from last_rows(pa.Table.from_batches(held))
                held, count = [], 0
        if count:
            yield from last_rows(pa.Table.from_batches(held))

    return df.mapInArrow(by_chunk, df.schema)


def upsert_last_wins(current: DataFrame | None, batch: DataFrame, key: str, order: list[str],
                     line_id: list[str]) -> DataFrame:
    """Upsert ``batch`` into ``current`` on ``key``; the row last in ``order`` wins.

    Both inputs carry the ``order`` columns, so replaying a batch or any
    suffix of the history gives the same table.  Rows with a NULL key never
    match: each distinct line (``line_id``) is kept as its own row.  Both
    cases are one aggregation (one scan, one shuffle): the group is the key,
    or the line itself when the key is NULL.
    """
    both = batch if current is None else current.unionByName(batch)
    line = F.when(F.col(key).isNull(), F.struct(*[F.col(c) for c in line_id]))
    others = [c for c in both.columns if c != key]
    # Dealt by the group before the aggregation, which sorts whole rows in memory: a file's split may hold millions.
    latest = (without_overtaken(both, key, order).withColumn("__line", line).repartition(key, "__line")
              .groupBy(key, "__line").agg(F.max_by(F.struct(*others), F.struct(*order)).alias("__r")))
    return latest.select(F.col(key), *[F.col(f"__r.{c}").alias(c) for c in others])


def replace_merge(target: DataFrame, source: DataFrame, key: str) -> DataFrame:
    """MERGE that replaces every column of matched rows and inserts new ones.

    Target rows whose key is absent from ``source`` are kept unchanged.  The
    source must be unique on ``key``; rows are written as they come, NULLs
    included, so a NULL in the source overwrites the old value.
    """
    kept = target.join(many_keys(source.select(key)), key, "left_anti")
    return kept.unionByName(source.select(*target.columns))


def fail_on_null(col: str, message: str):
    """Column ``col`` unchanged, raising ``message`` when a value is NULL."""
    return F.when(F.col(col).isNull(), F.raise_error(F.lit(message))).otherwise(F.col(col)).alias(col)


def max_id(df: DataFrame, id_col: str = "id") -> int:
    """Largest id in ``df`` (0 for an empty table): one scalar to the driver."""
    value = df.agg(F.max(id_col)).first()[0]
    return int(value) if value is not None else 0


def assign_surrogate_keys(df: DataFrame, start: int, order: list[str], id_col: str = "id") -> DataFrame:
    """Give each row a fresh dense id ``start + 1, start + 2, ...`` by ``order``.

    A global ``row_number`` would run in one task.  Instead the rows are
    range-partitioned and sorted by ``order`` and checkpointed to the shared
    folder (fixing each partition's contents), the per-partition row counts
    (one row per partition, a bounded table) are turned into offsets, and
    each row's id is its partition offset plus its position in the
    partition.  Ids are unique whatever the partitioning and stable on retry.
    """
    shared_dir(df.sparkSession)
    staged = df.repartitionByRange(*order).sortWithinPartitions(*order).checkpoint(eager=True)
    tagged = staged.select("*", F.spark_partition_id().alias("__p"),
                           F.monotonically_increasing_id().alias("__m"))
    sizes = tagged.groupBy("__p").agg(F.count(F.lit(1)).alias("__n"))
    offsets = sizes.select(
        "__p", (F.sum("__n").over(Window.orderBy("__p")) - F.col("__n")).alias("__off"))
    position = F.col("__m") - F.shiftleft(F.col("__p").cast("bigint"), 33)
    new_id = (F.lit(start).cast("bigint") + F.col("__off") + position + F.lit(1)).alias(id_col)
    return tagged.join(F.broadcast(offsets), "__p").select(new_id, *df.columns)


def new_members(dim: DataFrame, values: DataFrame, keys: list[str], id_col: str = "id",
                since: Sequence[str] = ()) -> DataFrame:
    """The distinct ``values`` (on ``keys``) that ``dim`` lacks, with fresh ids above its largest one.

    Comparison is exact and NULL equals NULL.  With ``since`` each member also
    carries the smallest of these columns that it occurs with, and ids are
    given in that order: members of earlier loads come first.
    """
    if since:
        first = values.groupBy(*keys).agg(F.min(F.struct(*since)).alias("__first"))
        candidates = first.select(*keys, "__first.*")
    else:
        candidates = values.select(*keys).distinct()
    return assign_surrogate_keys(anti_join_null_safe(candidates, dim, keys), max_id(dim, id_col), [*since, *keys], id_col)


def insert_new_members(dim: DataFrame, values: DataFrame, keys: list[str], id_col: str = "id") -> DataFrame:
    """Append the distinct ``values`` (on ``keys``) that ``dim`` lacks; existing rows keep their ids.

    A member with a NULL part is added once and never again.
    """
    return dim.unionByName(new_members(dim, values, keys, id_col).select(*dim.columns))
