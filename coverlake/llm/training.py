"""Bounded samples of labelled documents for fitting models."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, usable, rows_per_class: dict[int, int],
                    max_chars: int = 50_000) -> DataFrame:
    """Texts and labels (``text``, ``label``) to learn from.

    At most ``rows_per_class`` rows of each class are drawn by a hash of their
    id, among rows where ``usable(doc_id)`` holds and whose text has at most
    ``max_chars`` characters. The drawn ids are therefore few enough to
    broadcast, and the documents are scanned without a shuffle. Models score
    whole texts of every length; the limit concerns learning alone.
    """
    known = labels.select(F.col("doc_id").alias("_id"), F.col(label).cast("int").alias("label")).filter(
        F.col("_id").isNotNull() & F.col("label").isNotNull() & usable(F.col("_id")))
    drawn = None
    for value, rows in rows_per_class.items():
        some = known.filter(F.col("label") == value).orderBy(F.xxhash64("_id"), "_id").limit(rows)
        drawn = some if drawn is None else drawn.unionAll(some)
    return docs.select(F.col("doc_id").alias("_doc"), F.coalesce("text", F.lit("")).alias("text")).filter(
        F.length("text") <= max_chars).join(F.broadcast(drawn), F.col("_doc") == F.col("_id")).select("_id", "text", "label")
