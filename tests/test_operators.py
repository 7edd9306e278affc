"""Keyed merges, anti-join flavours, surrogate keys and ordered neighbours on small odd inputs."""

from __future__ import annotations

import random
from pyspark.sql import functions as F

from subscriber_lake.operators.joins import anti_join_outer_test, not_in_values
from subscriber_lake.operators.merge import (
    assign_surrogate_keys, insert_new_members, replace_merge, upsert_last_wins,
)


def test_upsert_last_wins_across_partitions_and_replay(spark):
    rows = [(k % 7 if k % 50 else None, f"v{k}", k // 100, f"f{k % 3}", k) for k in range(2000)]
    batch = spark.createDataFrame(rows, "key long, val string, t long, f string, n long").repartition(13)
    order = ["t", "f", "n"]
    out = upsert_last_wins(None, batch, "key", order, order)
    latest = {}
    for key, val, t, f, n in rows:
        if key is not None and (key not in latest or (t, f, n) > latest[key][0]):
            latest[key] = ((t, f, n), val)
    got = {r.key: r.val for r in out.where("key IS NOT NULL").collect()}
    assert got == {k: v for k, (_, v) in latest.items()}
    assert out.where("key IS NULL").count() == sum(1 for r in rows if r[0] is None)
    replay = upsert_last_wins(out, batch.where("n >= 1500"), "key", order, order)
    assert sorted(map(tuple, replay.collect()), key=repr) == sorted(map(tuple, out.collect()), key=repr)


def test_replace_merge_overwrites_with_null(spark):
    target = spark.createDataFrame([(1, "a"), (2, "b"), (None, "z")], "k long, v string")
    source = spark.createDataFrame([(2, None), (3, "c")], "k long, v string")
    got = sorted(map(tuple, replace_merge(target, source, "k").collect()), key=repr)
    assert got == sorted([(1, "a"), (2, None), (3, "c"), (None, "z")], key=repr)


def test_anti_join_flavours_and_new_members(spark):
    dim = spark.createDataFrame([(1, "a"), (2, None)], "id long, name string")
    src = spark.createDataFrame([("a",), ("b",), (None,)], "name string")
    assert not_in_values(src, "name", dim, "name").count() == 0
    outer = sorted((r.name for r in anti_join_outer_test(src, dim, ["name"]).collect()), key=repr)
    assert outer == sorted(["b", None], key=repr)
    grown = insert_new_members(dim, src, ["name"])
    assert sorted(map(tuple, grown.collect()), key=repr) == sorted([(1, "a"), (2, None), (3, "b")], key=repr)
    empty = spark.createDataFrame([], "id long, name string")
    assert not_in_values(src, "name", empty, "name").count() == 3


def test_surrogate_keys_are_dense_and_unique(spark):
    df = spark.range(0, 5000, 1, 7).select((F.col("id") * 7919 % 5000).alias("k"))
    out = assign_surrogate_keys(df, 100, ["k"]).collect()
    ids = sorted(r.id for r in out)
    assert ids == list(range(101, 5101))
    assert all(r.id == 101 + r.k for r in out)
