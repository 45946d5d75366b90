"""Stages of the corpus pipeline: operators whose decisions filter or encode the documents.

Each takes (spark, docs, data_dir).  All but the last return the columns they were given.  A
stage drops only what its operator decides on; documents with a null doc_id pass the stages
that decide by id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.llm import decontamination, exact_dedup, language_id, near_dedup, pieces
from tickerlake.llm.jobs import piece_model, read


def _without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The documents whose doc_id is not among `ids`."""
    return docs.join(ids.select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without letters and those whose language the model cannot tell."""
    model = language_id.train(docs)
    return language_id.identify(docs, model).where("accepted").select(*docs.columns)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of equal texts keep the document with the largest doc_id."""
    return _without(docs, exact_dedup.duplicate_groups(docs).where(~F.col("kept")))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate class."""
    return _without(docs, near_dedup.near_duplicate_classes(docs).where(~F.col("kept")))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark table."""
    return _without(docs, decontamination.contaminated(docs, read(spark, data_dir, "benchmark")))


def encode_pieces(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace each text by its SentencePiece ids, checked by decoding them."""
    return pieces.encode_documents(docs, piece_model()).drop("text")
