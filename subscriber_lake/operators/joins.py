"""Join helpers: id lookups and the two anti-join flavours."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def many_keys(df: DataFrame) -> DataFrame:
    """``df`` for a join that shuffles it, as a table with a row for each subscriber needs.

    Spark broadcasts what looks small by the size of its compressed files.  A
    file of ids is a tenth of its hash table, which every task would then hold.
    """
    return df.hint("shuffle_merge")


def null_safe_on(left: DataFrame, right: DataFrame, cols: list[str], right_cols: list[str] | None = None):
    """Join condition that treats NULL as equal to NULL on each pair of columns."""
    right_cols = right_cols or cols
    cond = None
    for lc, rc in zip(cols, right_cols):
        c = left[lc].eqNullSafe(right[rc])
        cond = c if cond is None else cond & c
    return cond


def lookup_id(df: DataFrame, dim: DataFrame, keys: list[str], dim_keys: list[str] | None = None,
              id_col: str = "id", out_col: str = "lookup_id", null_safe: bool = False) -> DataFrame:
    """Add the dimension id matching ``keys`` (NULL when none).

    The dimension is first reduced to one row per key (the smallest id wins),
    so the lookup never multiplies input rows; Spark broadcasts it when its
    size in bytes allows.  With ``null_safe`` a NULL key part matches a NULL member.
    """
    dim_keys = dim_keys or keys
    names = [f"__k{i}" for i in range(len(keys))]
    small = (dim.groupBy(*[F.col(k).alias(n) for k, n in zip(dim_keys, names)])
             .agg(F.min(id_col).alias(out_col)))
    cond = None
    for k, n in zip(keys, names):
        c = df[k].eqNullSafe(small[n]) if null_safe else (df[k] == small[n])
        cond = c if cond is None else cond & c
    return df.join(small, cond, "left").drop(*names)


def anti_join_null_safe(source: DataFrame, dim: DataFrame, keys: list[str],
                        dim_keys: list[str] | None = None) -> DataFrame:
    """Rows of ``source`` whose key equals no ``dim`` key, NULL equal to NULL."""
    dim_keys = dim_keys or keys
    names = [f"__d{i}" for i in range(len(keys))]
    small = dim.select(*[F.col(k).alias(n) for k, n in zip(dim_keys, names)]).distinct()
    return source.join(small, null_safe_on(source, small, keys, names), "left_anti")


def anti_join_outer_test(source: DataFrame, dim: DataFrame, keys: list[str],
                         dim_keys: list[str] | None = None) -> DataFrame:
    """``LEFT JOIN ... WHERE dim IS NULL`` on several columns.

    Ordinary equality: a source row with any NULL key part never matches and
    is always kept.
    """
    dim_keys = dim_keys or keys
    names = [f"__d{i}" for i in range(len(keys))]
    small = dim.select(*[F.col(k).alias(n) for k, n in zip(dim_keys, names)]).distinct()
    cond = None
    for k, n in zip(keys, names):
        c = source[k] == small[n]
        cond = c if cond is None else cond & c
    return source.join(small, cond, "left_anti")


def not_in_values(source: DataFrame, col: str, dim: DataFrame, dim_col: str) -> DataFrame:
    """Rows of ``source`` for which ``col NOT IN (SELECT dim_col FROM dim)`` is true.

    Three-valued logic: with an empty ``dim`` every row qualifies (NULL
    included); otherwise a NULL value never qualifies and one NULL member in
    ``dim`` rejects every row.  Two counts over ``dim`` settle those cases, so
    the rest is an ordinary anti join that also works for a large ``dim``.
    """
    members = dim.select(F.col(dim_col).alias("__m"))
    counts = members.agg(F.count("*").alias("__all"), F.count_if(F.col("__m").isNull()).alias("__null"))
    others = source.join(members.distinct(), source[col] == F.col("__m"), "left_anti")
    qualifies = (F.col("__all") == 0) | (F.col(col).isNotNull() & (F.col("__null") == 0))
    return others.join(F.broadcast(counts)).where(qualifies).drop("__all", "__null")  # counts is one row
