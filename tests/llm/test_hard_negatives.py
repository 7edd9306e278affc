"""Hard negatives against scoring every pair of vectors."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from subscriber_lake.llm import hard_negatives


def brute_force(rows, is_anchor) -> set[tuple]:
    """``rows`` are (id, label, vector) with unique ids."""
    found = set()
    for i, label, vec in filter(lambda r: is_anchor(r[0]), rows):
        scored = sorted((-sum(a * b for a, b in zip(vec, v, strict=True)), n, y) for n, y, v in rows if n != i)
        for s, positive, _ in [r for r in scored if r[2] == label][:5]:
            fit = [r for r in scored if r[2] != label and 80 * -s <= 100 * -r[0] <= 100 * -s][:5]
            found |= {(i, positive, rank, n, -s, -t) for rank, (t, n, _) in enumerate(fit, 1)}
    return found


@pytest.mark.parametrize("width", [3, 64, 70])
def test_equals_scoring_all_pairs(spark, monkeypatch, width):
    monkeypatch.setattr(hard_negatives, "ROW_BLOCK", 90)
    monkeypatch.setattr(hard_negatives, "ANCHOR_BLOCK", 20)
    draw = np.random.default_rng(width)
    vectors = draw.normal(size=(400, width)) * 32
    vectors[50:120] = vectors[50]  # one large group of copies
    vectors[120:140] = 0
    vectors[140:160] = vectors[50] * 0.9
    rows = [(n, int(draw.integers(4)), [int(x) for x in v]) for n, v in enumerate(vectors)]
    rows.append((500, 9, [7] * width))  # the only one of its label
    table = spark.createDataFrame([(*r, "x") for r in rows], "id long, label int, vec array<long>, score string")
    got = hard_negatives.mine_hard_negatives(table, F.col("id") % 10 == 0)
    assert {tuple(r) for r in got.collect()} == brute_force(rows, lambda i: i % 10 == 0)


def test_odd_rows(spark):
    rows = [(10, 1, [5, 5]), (10, 1, [5, 5]), (1, 1, [5]), (2, 2, [5, 4]), (2, 2, [5, 4]), (3, 2, None), (None, 2, [5, 5]),
            (4, None, [5, 5]), (5, 2, [5, None]), (6, 2, [])]
    table = spark.createDataFrame(rows, "id long, label int, vec array<int>")
    got = hard_negatives.mine_hard_negatives(table, F.col("id") == 10).collect()
    # Each of the two equal anchors has the other one as its best positive, then row 1, for which no score fits.
    assert sorted(map(tuple, got)) == [(10, 10, 1, 2, 50, 45)] * 2 + [(10, 10, 2, 2, 50, 45)] * 2
    assert hard_negatives.mine_hard_negatives(table.limit(0), F.col("id") == 10).count() == 0


def test_codes_bound_every_score():
    draw = np.random.default_rng(1)
    vectors = np.floor(draw.normal(size=(500, 100)) * 30)
    rotation = hard_negatives.random_rotation(100)
    codes, weights, rest = hard_negatives.encode(vectors, rotation)
    import pyarrow as pa

    block = hard_negatives.CodedBlock(pa.table({
        "row": np.arange(500), "id": np.arange(500), "label": np.zeros(500, int), "rest": rest,
        "vec": list(vectors.astype(int)), "codes": list(codes.reshape(500, -1).view(np.int64)), "weights": list(weights)}))
    for anchor in vectors[:50]:
        low, high = block.bounds(anchor, rotation, slice(0, 500))
        scores = vectors @ anchor
        assert (low <= scores).all() and (scores <= high).all()
        assert np.median(high - low) < 0.3 * np.linalg.norm(anchor) * np.median(np.linalg.norm(vectors, axis=1))
