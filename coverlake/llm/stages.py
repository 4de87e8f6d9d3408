"""The stages of corpus preparation: each takes (spark, docs, folder) and returns a table of documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coverlake.llm import mixing, tokens, toxicity
from coverlake.llm.decontaminate import find_leaks
from coverlake.llm.similar_sets import link_similar
from coverlake.llm.tables import crc_bucket, table
from coverlake.session import scratch_path


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose id is not in ``rejected``; all columns stay as they are."""
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("key"))
    return rows.join(rejected.select(F.col("doc_id").alias("key")), "key", "left_anti").select("row.*")


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity model, learned from the folder's labels, does not reject."""
    labels = table(spark, folder, "labels")
    model = toxicity.fit(docs, labels, lambda doc_id: crc_bucket(doc_id, 5) != 0)
    rows = docs.select(F.struct("*").alias("row"), toxicity.score(F.col("text"), model).alias("score"))
    return rows.filter("score < 0.5").select("row.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document, the one with the smallest id, of every group linked by nearly equal five-word shingles."""
    groups = link_similar(docs, percent=80, size=5)
    return _without(docs, groups.filter("component_id <> doc_id"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return _without(docs, find_leaks(docs, table(spark, folder, "benchmark")))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents repeated or left out so that the sources meet their target weights."""
    return mixing.mix(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The place, length and checksum of every document in the token table this stage writes."""
    path = scratch_path(spark, "tokens")
    tokens.write_tokens(docs, path, tokens.default_tokenizer())
    return tokens.read_tokens(spark, path, checksum=True).withColumnRenamed("ids", "ids_crc32")
