"""Report sinks and run state on plain Parquet folders.

Spark writes a folder atomically: its ``_SUCCESS`` marker appears only after
the job commits. The helpers here build on that: every change to a stored
table is a new, complete sub-folder, and readers only see sub-folders that
carry the marker. A stop half-way through a write therefore leaves nothing
visible, and the previous state stays readable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def write_csv_report(df: DataFrame, path: str, sort_by: list[str] | None = None) -> None:
    """Overwrite ``path`` with the rows of ``df`` as CSV with a header row.

    With ``sort_by`` the rows are range-partitioned and sorted, so the part
    files, read in name order, give the sorted report.
    """
    out = df.orderBy(*sort_by) if sort_by else df
    (out.write.mode("overwrite").option("header", True).option("escape", '"')
     .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").csv(path))


def read_csv_report(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).option("header", True).option("escape", '"').csv(path)


class _Fs:
    """Thin access to the Hadoop file system that holds ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self.root = root.rstrip("/")
        self.fs = self._Path(self.root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        return bool(self.fs.exists(self._Path(path)))

    def children(self, path: str) -> list[str]:
        if not self.exists(path):
            return []
        return sorted(str(s.getPath().getName()) for s in self.fs.listStatus(self._Path(path)) if s.isDirectory())


def path_exists(spark: SparkSession, path: str) -> bool:
    return _Fs(spark, path).exists(path)


class VersionedTable:
    """A table stored as numbered, complete Parquet sub-folders.

    ``replace`` writes the next ``v=NNNNNNNN`` folder holding the whole table;
    ``append`` writes the next folder holding only new rows. ``read`` returns
    the latest full version plus every complete append after it. A folder is
    complete once Spark has written its ``_SUCCESS`` marker.
    """

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self._fs = _Fs(spark, self.root)

    def _complete(self) -> list[str]:
        names = [n for n in self._fs.children(self.root) if n.startswith(("v=", "a="))]
        return [n for n in names if self._fs.exists(f"{self.root}/{n}/_SUCCESS")]

    def _next(self) -> int:
        names = [n for n in self._fs.children(self.root) if n.startswith(("v=", "a="))]
        return 1 + max((int(n[2:]) for n in names), default=0)

    def exists(self) -> bool:
        return bool(self._complete())

    def read(self, upto: int | None = None) -> DataFrame:
        """The table as of version ``upto`` (default: the latest complete version)."""
        names = sorted(self._complete(), key=lambda n: int(n[2:]))
        if upto is not None:
            names = [n for n in names if int(n[2:]) <= upto]
        fulls = [i for i, n in enumerate(names) if n.startswith("v=")]
        live = names[fulls[-1]:] if fulls else names
        if not live:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*[f"{self.root}/{n}" for n in live])

    def replace(self, df: DataFrame) -> None:
        df.select(*self.schema.fieldNames()).write.mode("error").parquet(f"{self.root}/v={self._next():08d}")

    def append(self, df: DataFrame) -> None:
        df.select(*self.schema.fieldNames()).write.mode("error").parquet(f"{self.root}/a={self._next():08d}")

    def is_committed(self, version: int) -> bool:
        return any(int(n[2:]) == version for n in self._complete())

    def commit(self, version: int, df: DataFrame, append: bool = False) -> bool:
        """Write ``df`` as exactly ``version`` unless that version is already complete.

        Streaming sinks pass ``epoch + 1``: a replayed epoch finds its version
        complete and writes nothing, and a half-written one is overwritten.
        Returns whether anything was written.
        """
        if self.is_committed(version):
            return False
        kind = "a" if append else "v"
        df.select(*self.schema.fieldNames()).write.mode("overwrite").parquet(f"{self.root}/{kind}={version:08d}")
        return True

    def upsert(self, version: int, updates: DataFrame, keys: list[str]) -> bool:
        """Commit ``version`` as the previous version with ``updates`` replacing rows of equal keys."""
        if self.is_committed(version):
            return False
        if not any(int(n[2:]) < version for n in self._complete()):
            return self.commit(version, updates)
        base = self.read(upto=version - 1)
        kept = base.join(updates.select(*keys).distinct(), keys, "left_anti")
        return self.commit(version, kept.unionByName(updates.select(*self.schema.fieldNames())))


class RunLog:
    """One row per run: what it read and stored, and the high-water marks after it, written together."""

    METRICS = ["batch_id", "rows_read", "rows_in", "errors", "rows_stored"]

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self._rows = VersionedTable(spark, root, T.StructType([
            T.StructField("run", T.LongType()), *[T.StructField(n, T.LongType()) for n in self.METRICS],
            T.StructField("marks", T.MapType(T.StringType(), T.DateType()))]))

    def marks(self) -> dict:
        """The mark of each source after the latest run."""
        latest = self._rows.read().agg(F.max_by("marks", "run")).first()
        return latest[0] or {}

    def metrics(self) -> DataFrame:
        """One row per finished run."""
        return self._rows.read().filter("batch_id IS NOT NULL").select(*self.METRICS)

    def save(self, marks: dict, metrics: dict | None = None) -> None:
        """Record a run in one write. Without ``metrics``, only the marks are set."""
        run = 1 + (self._rows.read().agg(F.max("run")).first()[0] or 0)
        row = (run, *[(metrics or {}).get(n) for n in self.METRICS], marks)
        self._rows.append(self.spark.createDataFrame([row], self._rows.schema).coalesce(1))
