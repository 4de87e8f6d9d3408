"""The corpus jobs applied to whole tables: each takes (spark, folder) and returns its full result."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coverlake.llm import html_text, mixing, pair_merging, quality_model, quality_rules, tokens, toxicity
from coverlake.llm.centroids import cluster_vectors, scaled_components
from coverlake.llm.decontaminate import find_leaks
from coverlake.llm.repeated_passages import remove_repeated_passages
from coverlake.llm.repeated_strings import remove_repeated_strings
from coverlake.llm.similar_sets import link_similar
from coverlake.llm.tables import crc_bucket, table
from coverlake.llm.tokens import default_tokenizer
from coverlake.session import cut_lineage, scratch_path


def line_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Word, symbol and repetition counts of every document, and whether it is kept after line cleaning."""
    return quality_rules.judge(table(spark, folder, "documents")).drop("clean_text")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document the weighted mix of all sources takes."""
    plan = mixing.plan_mix(table(spark, folder, "documents"))
    return plan.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def token_index(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Write all documents as coded token ids, read them back, and return each document's place and checksum.

    ``tokenizer`` is a ``tokenizers`` file; by default ``byte_bpe_50k.json`` in ``$TOKENIZER_DIR``.
    """
    path = scratch_path(spark, "tokens")
    tokens.write_tokens(table(spark, folder, "documents"), path, tokenizer or default_tokenizer())
    return tokens.read_tokens(spark, path, checksum=True).withColumnRenamed("ids", "ids_crc32")


def text_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A learned quality score for every document; every third labelled row is held out from learning."""
    docs = table(spark, folder, "documents")
    model = quality_model.fit(docs, table(spark, folder, "labels"), lambda doc_id: crc_bucket(doc_id, 3) != 1)
    scored = docs.select("doc_id", (crc_bucket(F.col("doc_id"), 3) == 1).alias("held_out"),
                         quality_model.score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document; every fifth labelled row is held out from learning."""
    docs = table(spark, folder, "documents")
    model = toxicity.fit(docs, table(spark, folder, "labels"), lambda doc_id: crc_bucket(doc_id, 5) != 0)
    scored = docs.select("doc_id", (crc_bucket(F.col("doc_id"), 5) == 0).alias("held_out"),
                         toxicity.score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that earlier documents have in the same run of 50, and a digest of the rest."""
    return remove_repeated_passages(table(spark, folder, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes of every document that earlier documents have in the same 50-byte string, and a digest of the rest."""
    return remove_repeated_strings(table(spark, folder, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents linked by nearly equal sets of four-word shingles."""
    return link_similar(table(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item or a near copy of one."""
    return find_leaks(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    pages = table(spark, folder, "pages").select("page_id", "url", html_text.extract(F.col("html")).alias("text"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))


def token_round_trip(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them.

    ``tokenizer`` is a ``tokenizers`` file; by default ``byte_bpe_50k.json`` in ``$TOKENIZER_DIR``.
    """
    path = tokenizer or default_tokenizer()
    coded = table(spark, folder, "documents").select("doc_id", pair_merging.encode(F.col("text"), path).alias("ids"))
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                        F.sha2(pair_merging.decode(F.col("ids"), path), 256).alias("decoded_sha256"))


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """The cluster of every embedding after three rounds, with the inertia of its cluster and of all."""
    vectors = table(spark, folder, "embeddings").select(F.col("vec_id").alias("id"), scaled_components(F.col("embedding")).alias("vector"))
    by_hash = F.sha2(F.concat(F.lit("1:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    assigned, centroids = cluster_vectors(vectors, by_hash)
    rows = cut_lineage(assigned)
    inertia = {r["cluster"]: r["inertia"] for r in rows.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    known = spark.createDataFrame([(c, n, sum(inertia.values()), digests[c]) for c, n in inertia.items()],
                                  "cluster int, cluster_inertia bigint, inertia bigint, centroid_sha256 string")
    return rows.join(F.broadcast(known), "cluster").select(  # one row per centroid
        F.col("id").alias("vec_id"), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
