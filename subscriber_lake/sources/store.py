"""Versioned warehouse folders with publish markers.

Parquet folders cannot be updated in place, so each refresh writes every
table into a new version folder and, only after its checks pass, adds a
small publish marker.  Readers take the newest published version; a run that
stops half-way leaves an unpublished folder that nobody reads.  Nothing is
ever overwritten or deleted.  One writer per warehouse root is assumed.
"""

from __future__ import annotations

import json
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from subscriber_lake import schemas

_MARKER = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("version_dir", T.StringType()),
    T.StructField("meta", T.StringType()),
])


class WarehouseStore:
    """Tables of one warehouse under ``root``, in published versions."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._last_seen = 0

    def new_version_dir(self) -> str:
        return f"{self.root}/versions/{uuid.uuid4().hex}"

    def write(self, version_dir: str, name: str, df: DataFrame) -> DataFrame:
        """Write one table of a version and return it read back (lineage cut)."""
        path = f"{version_dir}/{name}"
        df.write.parquet(path)
        return self.read_path(path, name, df.schema)

    def read_path(self, path: str, name: str, schema: T.StructType | None = None) -> DataFrame:
        schema = schema or schemas.ALL_TABLES.get(name)
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(path)

    def latest(self) -> tuple[str, dict] | None:
        """The newest published version folder and its metadata, or None.

        Markers are named by their sequence number, so only their names are
        listed and the newest complete one is read.
        """
        jvm = self.spark._jvm
        folder = jvm.org.apache.hadoop.fs.Path(f"{self.root}/_published")
        files = folder.getFileSystem(self.spark._jsc.hadoopConfiguration())
        if not files.exists(folder):
            return None
        for name in sorted((f.getPath().getName() for f in files.listStatus(folder)), reverse=True):
            row = self.spark.read.schema(_MARKER).json(f"{self.root}/_published/{name}").first()
            if row is not None:
                self._last_seen = max(self._last_seen, int(row["seq"]))
                return row["version_dir"], json.loads(row["meta"] or "{}")
        return None

    def publish(self, version_dir: str, meta: dict | None = None) -> None:
        """Make ``version_dir`` the current version (after its checks passed).

        Markers are ordered by their sequence number: the publishing time in
        microseconds (one writer per warehouse), and never below the last
        number this store has seen, so publishing itself reads nothing.
        """
        seq = max(time.time_ns() // 1000, self._last_seen + 1)
        self._last_seen = seq
        marker = self.spark.createDataFrame([(seq, version_dir, json.dumps(meta or {}))], _MARKER)
        marker.coalesce(1).write.json(f"{self.root}/_published/{seq:012d}-{uuid.uuid4().hex[:8]}")

    def table(self, version_dir: str, name: str) -> DataFrame:
        return self.read_path(f"{version_dir}/{name}", name)
