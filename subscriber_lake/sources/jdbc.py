"""Relational database sink and source over JDBC.

The fact table is written with the DataFrame JDBC writer (batched inserts
from every task) and read back in parallel ranges of its integer id: the id
bounds come from one small ``min``/``max`` query, and Spark splits
[min, max] into ``num_partitions`` ranges, the first and last open-ended so
no row is lost at the borders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_table(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None,
                mode: str = "errorifexists", batch_size: int = 10_000) -> None:
    """Write ``df`` to a new database table named ``table`` (columns and types from the schema)."""
    options = {"batchsize": str(batch_size), **(properties or {})}
    df.write.mode(mode).jdbc(url, table, properties=options)


def read_table_by_id_range(spark: SparkSession, url: str, table: str, id_column: str = "id",
                           num_partitions: int = 8, properties: dict[str, str] | None = None) -> DataFrame:
    """Read ``table`` back as ``num_partitions`` parallel range queries on ``id_column``."""
    props = dict(properties or {})
    bounds = spark.read.jdbc(
        url, f"(SELECT MIN({id_column}) AS lo, MAX({id_column}) AS hi FROM {table}) b", properties=props).first()
    if bounds is None or bounds[0] is None:
        return spark.read.jdbc(url, table, properties=props)
    lo, hi = int(bounds[0]), int(bounds[1])
    return spark.read.jdbc(url, table, column=id_column, lowerBound=lo, upperBound=hi + 1,
                           numPartitions=max(1, num_partitions), properties=props)
