"""Bounded samples of labelled texts for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(id_col: str, parts: int, part: int) -> Column:
    """Whether a document belongs to the fixed share that no classifier learns from."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % parts == part, F.lit(False))


def labelled_sample(df: DataFrame, labels: DataFrame, label: str, per_class: int, id_col: str,
                    text_col: str) -> tuple[list[tuple[str, int]], list[float]]:
    """Up to ``per_class`` texts of each class 0 and 1 with their label, and the weight of each class.

    Ids are chosen by a hash, so the sample is random and repeatable.  The
    weights restore the classes' shares in ``labels``.  Rows without an id,
    text or label are left out; for an id with several labels or texts one
    of them is taken.
    """
    known = labels.where(F.col(label).isin(0, 1) & F.col(id_col).isNotNull()).groupBy(id_col).agg(
        F.max(label).alias("label"))
    counts = dict(known.groupBy("label").count().collect())
    order = F.xxhash64(id_col), F.col(id_col)
    chosen = [known.where(F.col("label") == y).orderBy(*order).limit(per_class) for y in (0, 1)]
    # At most 2 * per_class ids.
    rows = df.select(id_col, F.col(text_col).alias("text")).join(F.broadcast(chosen[0].union(chosen[1])), id_col)
    texts = sorted({r[id_col]: (r["text"], r["label"]) for r in rows.dropna().collect()}.items())
    sample = [(text, y) for _, (text, y) in texts]
    found = [sum(y == c for _, y in sample) for c in (0, 1)]
    return sample, [counts.get(c, 0) / max(1, found[c]) for c in (0, 1)]
