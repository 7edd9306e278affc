"""Publishing warehouse versions as catalog tables in the bronze, silver and gold schemas.

Each published version folder is exposed as external Parquet tables, so SQL
users can query ``gold.fct_sales`` and the other tables by name.  Dropping an
external table never deletes its files; re-pointing a name is how a new
version becomes visible.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

# Catalog name of each stored table: layer schema and table name.
CATALOG_NAMES = {
    "bronze": ("bronze", "subscribers"),
    "subscriber_silver": ("silver", "subscribers"),
    "account_dim": ("gold", "dim_account"),
    "device_dim": ("gold", "dim_device"),
    "plan_dim": ("gold", "dim_subscription"),
    "sales_fact": ("gold", "fct_sales"),
    "calendar_dim": ("gold", "dim_date"),
}


def create_layers(spark: SparkSession) -> None:
    """Create the three layer schemas if they do not exist."""
    for schema in ("bronze", "silver", "gold"):
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {schema}")


def expose_version(spark: SparkSession, version_dir: str, tables: list[str] | None = None) -> None:
    """Point the catalog tables at the tables of one published version folder."""
    create_layers(spark)
    for name in tables or list(CATALOG_NAMES):
        schema, table = CATALOG_NAMES[name]
        spark.sql(f"DROP TABLE IF EXISTS {schema}.{table}")
        spark.sql(f"CREATE TABLE {schema}.{table} USING parquet LOCATION '{version_dir}/{name}'")
