"""The corpus pipeline: from raw documents to token ids, one stage after another.

Each stage takes (spark, docs, data_dir), works on everything that its predecessor kept, and
is written as Parquet before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickerlake.llm import stages
from tickerlake.llm.frames import written

STAGES = [
    ("language identification", stages.keep_known_languages),
    ("exact deduplication", stages.drop_exact_copies),
    ("near-duplicate removal", stages.drop_near_copies),
    ("benchmark decontamination", stages.drop_benchmark_leaks),
    ("piece encoding", stages.encode_pieces),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table in `data_dir`."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), name)
    return docs
