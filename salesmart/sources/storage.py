"""Stored warehouse builds.

Every build is written to a new folder, ``<root>/builds/<build_id>/<table>``, and
never modified afterwards. A build becomes visible to readers only when a
publication record for it is written to ``<root>/published`` after its checks
pass, so a reader always sees the last complete build, and an interrupted or
failed build is simply never published: a rerun starts a new folder rather than
reusing partial output. All reads and writes go through Spark, so the root may be
any file system Spark can use.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmart.session import warehouse_root

_PUBLICATION_SCHEMA = T.StructType(
    [
        T.StructField("build_id", T.StringType(), False),
        T.StructField("published_at", T.TimestampType(), False),
    ]
)


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Store a table in full at a new path.

    The write fails if the path already exists: tables of a build are never
    replaced in place, each build gets new folders instead.
    """
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_table(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """A stored table; with ``schema`` given, an empty table reads back empty
    instead of failing schema inference."""
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)


class BuildStore:
    """Builds of the warehouse under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @classmethod
    def for_session(cls, spark: SparkSession) -> BuildStore:
        return cls(spark, warehouse_root(spark))

    def new_build(self, label: str = "build") -> str:
        stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
        return f"{stamp}-{label}-{uuid.uuid4().hex[:8]}"

    def table_path(self, build_id: str, name: str) -> str:
        return f"{self.root}/builds/{build_id}/{name}"

    def write(self, build_id: str, name: str, df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        """Store a table of a build and return it read back from storage."""
        path = self.table_path(build_id, name)
        # Labels the Spark jobs of this write in the event log and UI.
        self.spark.sparkContext.setJobDescription(f"store {name}")
        try:
            write_table(df, path, partition_by)
        finally:
            self.spark.sparkContext.setJobDescription(None)
        return read_table(self.spark, path, df.schema)

    def read(self, build_id: str, name: str) -> DataFrame:
        return read_table(self.spark, self.table_path(build_id, name))

    def publish(self, build_id: str) -> None:
        """Mark a build complete; readers switch to it."""
        now = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
        record = self.spark.createDataFrame([(build_id, now)], _PUBLICATION_SCHEMA)
        record.coalesce(1).write.mode("errorifexists").json(f"{self.root}/published/{build_id}")

    def _latest(self, pattern: str, schema: T.StructType, stamp: str):
        try:
            records = self.spark.read.schema(schema).json(pattern)
            found = records.orderBy(F.col(stamp).desc(), F.col("build_id").desc()).limit(1).collect()
        except Exception as exc:
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                return None
            raise
        return found[0] if found else None

    def latest_published(self) -> str | None:
        """The most recently published build, or None when there is none."""
        latest = self._latest(f"{self.root}/published/*", _PUBLICATION_SCHEMA, "published_at")
        return latest["build_id"] if latest else None
