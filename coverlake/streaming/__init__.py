"""Structured Streaming jobs over feeds that arrive as files.

Each job reads a feed folder as a file stream, keeps its running state in
Spark's state store or in versioned tables, and writes through
``foreachBatch`` with the epoch number as the version, so a restart from the
checkpoint neither repeats nor loses a micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from coverlake.sources.tables import SCHEMAS


def feed_stream(spark: SparkSession, folder: str, name: str, max_files: int | None = None) -> DataFrame:
    """A file stream over one feed in ``folder``: a ``NAME.parquet`` folder of parts, or a single file."""
    path = f"{folder.rstrip('/')}/{name}.parquet"
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)


def run_to_end(writer, checkpoint: str) -> None:
    """Process everything available now, then stop."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
