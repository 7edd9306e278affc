"""Column dependencies against counting each one on its own."""

from __future__ import annotations

from itertools import combinations

import pytest

from subscriber_lake.operators import dependencies
from subscriber_lake.operators.dependencies import column_dependencies
from subscriber_lake.plans import jobs
from subscriber_lake.sources.tables import read_table


def one_by_one(rows: list[tuple], columns: list[str]) -> set:
    """Every smallest dependency with at most 1 percent of exceptions, counted by its definition."""
    held = {}
    for size in range(3):
        for determinant in combinations(sorted(columns), size):
            for dependent in set(columns) - set(determinant):
                if any(set(d) < set(determinant) and c == dependent for d, c in held):
                    continue
                places, at = [columns.index(c) for c in determinant], columns.index(dependent)
                groups = {}
                for row in rows:
                    counts = groups.setdefault(tuple(row[i] for i in places), {})
                    counts[row[at]] = counts.get(row[at], 0) + 1
                exceptions = len(rows) - sum(max(counts.values()) for counts in groups.values())
                if 100 * exceptions <= len(rows):
                    held[determinant, dependent] = exceptions
    return {(*key, n) for key, n in held.items()}


def found(df) -> set:
    rows = df.collect()
    got = {(tuple(r.determinant), r.dependent, r.exceptions) for r in rows}
    assert len(got) == len(rows)
    return got


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_subscriber_columns(spark, folder, request):
    folder = request.getfixturevalue(folder)
    silver = read_table(spark, folder, "subscriber_silver")
    assert found(jobs.column_dependencies(spark, folder)) == one_by_one(list(map(tuple, silver.collect())), silver.columns)


def test_pairs_nulls_and_the_limit(spark):
    """Made-up rows: a and b together give their sum; c is constant but for 1 percent of the rows, d for 2 percent."""
    rows = [(i % 5 or None, i // 5 % 4, (i % 5) + (i // 5 % 4), "x" if i >= 2 else None, "y" if i >= 4 else str(i))
            for i in range(200)]
    df = spark.createDataFrame(rows, "a int, b int, `a.b` int, c string, d string")
    got = found(column_dependencies(df))
    assert got == one_by_one(rows, df.columns)
    assert {((), "c", 2), (("a", "b"), "a.b", 0)} <= got and not any(d == () and c == "d" for d, c, _ in got)
    assert found(column_dependencies(df.limit(0))) == {((), c, 0) for c in df.columns}


def test_a_column_without_repeats_is_not_counted_with_each_other_one(spark, monkeypatch):
    """Made-up rows: ``id`` never repeats, and in the second table it does once."""
    counted, count = [], dependencies.count_exceptions

    def recording(df, asked, rows):
        counted.extend({*determinant, dependent} for determinant, dependent in asked)
        return count(df, asked, rows)

    monkeypatch.setattr(dependencies, "count_exceptions", recording)
    rows = [(i, i % 7, i % 3) for i in range(300)]
    for repeated in ([], [(0, 5, 2)]):
        df = spark.createDataFrame(rows + repeated, "id int, a int, b int")
        assert found(column_dependencies(df)) == one_by_one(rows + repeated, df.columns)
        assert any("id" in columns for columns in counted) == bool(repeated)


def test_counts_are_dealt_into_small_tasks(spark, monkeypatch):
    monkeypatch.setattr(dependencies, "TASK_COUNTS", 100)
    df = spark.range(1000, numPartitions=1).selectExpr("id AS a", "id % 2 AS b")
    plan = dependencies.count_values(df, {1, 2, 3}, 1000)._jdf.queryExecution().executedPlan().toString()
    assert "31), REPARTITION_BY_NUM" in plan
