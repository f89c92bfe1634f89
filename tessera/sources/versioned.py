"""A table published as immutable versions behind an append-only version log.

Each version is a complete Parquet folder written by one Spark job, so it appears
whole.  Publishing appends one row to ``_log``; readers take the newest logged
version, so they switch at once and a reader already scanning an older version
keeps reading it undisturbed.  Versions are never modified or removed.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

LOG_SCHEMA = "version string, rows bigint, note string"


class VersionedTable:
    def __init__(self, spark: SparkSession, root: str, schema: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema

    def log(self) -> DataFrame:
        try:
            return self.spark.read.schema(LOG_SCHEMA).parquet(f"{self.root}/_log")
        except AnalysisException:
            return self.spark.createDataFrame([], LOG_SCHEMA)

    def current_version(self) -> str | None:
        row = self.log().agg(F.max("version").alias("v")).first()
        return row["v"] if row else None

    def create_if_absent(self) -> None:
        """Publish an empty first version when the table has none."""
        if self.current_version() is None:
            self.publish(self.spark.createDataFrame([], self.schema), note="created")

    def publish(self, rows: DataFrame, note: str | None = None) -> str:
        version = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        path = f"{self.root}/versions/{version}"
        rows.write.parquet(path)
        count = self.spark.read.schema(self.schema).parquet(path).count()
        self.spark.createDataFrame([(version, count, note)], LOG_SCHEMA).coalesce(1).write.mode("append").parquet(
            f"{self.root}/_log"
        )
        return version

    def read(self, version: str | None = None) -> DataFrame:
        v = version or self.current_version()
        if v is None:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(f"{self.root}/versions/{v}")
