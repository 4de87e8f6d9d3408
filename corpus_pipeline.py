"""Prepare the ``documents`` table for language-model training.

Each stage takes the documents its predecessor kept, is written as Parquet
and read back, so a failed run loses one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from coverlake.llm import stages
from coverlake.llm.tables import table
from coverlake.session import scratch_path

STAGES = [
    ("toxicity", stages.drop_toxic),
    ("near copies", stages.drop_near_copies),
    ("benchmark leaks", stages.drop_benchmark_leaks),
    ("source mix", stages.mix_sources),
    ("token output", stages.write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return what the last one makes."""
    docs = table(spark, sf_dir, "documents")
    folder = scratch_path(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/stage-{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
