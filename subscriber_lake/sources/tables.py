"""Reading warehouse tables stored as Parquet folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subscriber_lake import schemas


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder`` and cast it to its declared schema.

    The declared schema is applied by name so a file written with narrower
    integer types still yields the warehouse's types; unknown tables are read
    as stored.
    """
    df = spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
    schema = schemas.ALL_TABLES.get(name)
    if schema is None:
        return df
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_tables(spark: SparkSession, folder: str, names: list[str]) -> dict[str, DataFrame]:
    """Read several tables of one folder."""
    return {n: read_table(spark, folder, n) for n in names}
