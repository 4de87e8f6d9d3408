"""Reading the corpus tables, and the word rule all text jobs share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# A word is a maximal run of characters other than ASCII white space.
SPACES = " \t\n\x0b\f\r"
WORD_BREAK = r"[\x20\x09-\x0D]+"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of ``folder``, by a path any Spark file system can open."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def words_of(text: Column) -> Column:
    """The words of a text in order; an empty array for NULL or blank text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), WORD_BREAK), "")


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often ``body`` uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def crc_bucket(doc_id: Column, buckets: int) -> Column:
    """crc32 of the id written as text, modulo ``buckets``: a stable split of labelled rows."""
    return F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(buckets))


def run_hashes(words: Column, window: int) -> Column:
    """A hash of every run of ``window`` words, in order; an empty array if there are fewer words."""
    def runs(h: Column) -> Column:
        # Shifted word hashes joined by XOR depend on the words and their order, like a hash of the run.
        def run(x: Column, i: Column) -> Column:
            for k in range(1, window):
                x = x.bitwiseXOR(F.shiftleft(F.get(h, i + k), k))
            return x

        return F.when(F.size(h) >= window, F.slice(
            F.transform(h, run), 1, F.greatest(F.size(h) - (window - 1), F.lit(1)))).otherwise(
                F.array().cast("array<bigint>"))

    return let(F.transform(words, lambda w: F.xxhash64(w)), runs)
