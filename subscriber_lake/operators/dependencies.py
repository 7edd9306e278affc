"""Which columns of a table determine others, apart from a few exceptions."""

from __future__ import annotations

from itertools import combinations
from math import prod

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PART = 10  # a first look takes one row in this many
TASK_COUNTS = 1_000_000  # how many counts a task keeps at most before they are shuffled, some 300 MB

Dependency = tuple[tuple[str, ...], str]  # the determining columns and the one they determine


def _only(mask: str, names: list[str]) -> list[Column]:
    """Columns ``__0``, ``__1``...: those of ``names`` whose bits are set in ``mask``, the others NULL."""
    return [F.when(F.col(mask).bitwiseAND(1 << i) != 0, F.col(f"`{name}`")).alias(f"__{i}") for i, name in enumerate(names)]


def count_values(df: DataFrame, sets: set[int], rows: int) -> DataFrame:
    """How many ``__rows`` have the same values, for each of the ``sets`` of columns, given as bits.

    All sets share one pass: a row is counted once for each of them before
    anything is shuffled.  NULL is a value like any other.  ``rows`` is the
    size of ``df``: its rows are dealt into as many tasks as keep their counts
    small, since one file may hold many millions.
    """
    dealt = df.repartition(rows * len(sets) // TASK_COUNTS + 1, *[F.col(f"`{c}`") for c in df.columns])
    columns = F.array(*[F.lit(mask) for mask in sorted(sets)])
    return (dealt.select("*", F.explode(columns).alias("__columns")).select("__columns", *_only("__columns", df.columns))
            .groupBy("__columns", *[f"__{i}" for i in range(len(df.columns))]).agg(F.count(F.lit(1)).alias("__rows")))


def count_exceptions(df: DataFrame, dependencies: list[Dependency], rows: int) -> dict[Dependency, int]:
    """For each dependency, how many of the ``rows`` must go so that equal determinants always have equal dependents."""
    if not dependencies:
        return {}
    bit = {c: 1 << i for i, c in enumerate(df.columns)}
    asked = [(sum(bit[c] for c in (*determinant, dependent)), bit[dependent], i)
             for i, (determinant, dependent) in enumerate(dependencies)]
    keys = [f"__{i}" for i in range(len(df.columns))]
    wanted = df.sparkSession.createDataFrame(asked, "__columns int, __dependent int, __no int")
    by_determinant = (count_values(df, {mask for mask, _, _ in asked}, rows)
                      .join(F.broadcast(wanted), "__columns")  # one row per dependency
                      .withColumn("__determinant", F.col("__columns").bitwiseXOR(F.col("__dependent")))
                      .select("__no", "__rows", *_only("__determinant", keys))
                      .groupBy("__no", *keys).agg((F.sum("__rows") - F.max("__rows")).alias("__exceptions")))
    found = {r["__no"]: r["n"] for r in by_determinant.groupBy("__no").agg(F.sum("__exceptions").alias("n")).collect()}
    return {dependency: found.get(i, 0) for i, dependency in enumerate(dependencies)}


def column_dependencies(df: DataFrame, max_percent: int = 1, largest: int = 2) -> DataFrame:
    """The smallest sets of up to ``largest`` columns that determine another one in all but ``max_percent`` of the rows.

    Returns ``determinant`` (column names in alphabetical order, none for a
    column that is all but constant), ``dependent`` and ``exceptions``.  Sets
    are tried by size, and only while no part of them determines the column.
    The number of different values in each column settles many: a column
    without repeated values determines all others, and few values cannot
    determine many.  Most others are ruled out on a tenth of the rows: what has
    too many exceptions there for the whole table has them in the whole table
    too.  Only the rest is counted over all rows.  An empty table has no
    exceptions, so every column counts as constant.
    """
    rows = df.count()
    part = df.where(F.pmod(F.xxhash64(*[F.col(f"`{c}`") for c in df.columns]), F.lit(PART)) == 0)
    singles = count_values(df, {1 << i for i in range(len(df.columns))}, rows).groupBy("__columns").agg(
        F.count(F.lit(1)).alias("different"), F.max("__rows").alias("most")).collect()
    of = {df.columns[r["__columns"].bit_length() - 1]: r for r in singles}

    def few(exceptions: int) -> bool:
        return 100 * exceptions <= max_percent * rows

    def possible(determinant: tuple[str, ...], dependent: str) -> bool:
        """Each combination of determining values keeps one dependent value, so at most the rows of the most frequent."""
        return few(rows - prod(of[c]["different"] for c in determinant) * of[dependent]["most"])

    def holding(table: DataFrame, dependencies: list[Dependency], size: int) -> dict[Dependency, int]:
        return {d: n for d, n in count_exceptions(table, dependencies, size).items() if few(n)}

    constant = {((), c): rows - of[c]["most"] if rows else 0 for c in df.columns}
    held: dict[Dependency, int] = {d: n for d, n in constant.items() if few(n)}
    for size in range(1, largest + 1):
        determined = {c: [set(d) for d, dependent in held if dependent == c] for c in df.columns}
        tried = [(determinant, c) for determinant in combinations(sorted(df.columns), size) for c in df.columns
                 if c not in determinant and not any(d <= set(determinant) for d in determined[c])]
        unique = {d: 0 for d in tried if any(of[c]["different"] == rows for c in d[0])}
        open_ones = [d for d in tried if d not in unique and possible(*d)]
        held |= unique | holding(df, list(holding(part, open_ones, rows // PART)), rows)
    return df.sparkSession.createDataFrame(
        [(list(determinant), dependent, n) for (determinant, dependent), n in held.items()],
        "determinant array<string>, dependent string, exceptions bigint")
