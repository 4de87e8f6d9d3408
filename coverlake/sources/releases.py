"""Stored tables that are published together.

A job stages each table in a new folder of its own and then publishes all of
them with one small write, the release, which names the folder of every table.
Readers follow the latest complete release, so they see either all new tables
or all old ones, on file systems without atomic renames too.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from coverlake.sources.sinks import VersionedTable

RELEASE_SCHEMA = T.StructType([T.StructField("name", T.StringType()), T.StructField("path", T.StringType())])


class ReleasedTables:
    """The tables stored under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._releases = VersionedTable(spark, f"{self.root}/releases", RELEASE_SCHEMA)

    def paths(self) -> dict[str, str]:
        """The folder of each published table."""
        return {r["name"]: r["path"] for r in self._releases.read().collect()}

    def stage(self, name: str, df: DataFrame, partition_by: Sequence[str] = ()) -> str:
        """Write ``df`` to a new folder, which nobody reads before it is published."""
        path = f"{self.root}/{name}/{uuid.uuid4().hex}"
        df.write.partitionBy(*partition_by).parquet(path)
        return path

    def publish(self, staged: dict[str, str]) -> None:
        """Make staged folders the current version of their tables, all at once; other tables stay."""
        current = self.paths() | staged
        self._releases.replace(self.spark.createDataFrame(sorted(current.items()), RELEASE_SCHEMA).coalesce(1))

    def exists(self, name: str) -> bool:
        return name in self.paths()

    def read(self, name: str) -> DataFrame:
        """The current version of the table ``name``; KeyError if it was never published."""
        return self.spark.read.parquet(self.paths()[name])
