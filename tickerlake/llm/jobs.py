"""The corpus jobs: each takes (spark, data_dir) and applies one operator to its whole table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.llm import (
    decontamination, exact_dedup, language_id, mixing, near_dedup, personal_data, pieces, quality, repeats,
    toxicity, training_order,
)
from tickerlake.llm.frames import remainder, shared_folder


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of them.

    `held_out` marks the quarter that taught nothing, for measuring accuracy.
    """
    documents = read(spark, data_dir, "documents").withColumn("held_out", remainder("doc_id", 4) == 2)
    model = language_id.train(documents.where(~F.col("held_out")))
    return language_id.identify(documents.select("doc_id", "held_out", "text"), model).drop("text")


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labelled ones."""
    documents, labels = read(spark, data_dir, "documents"), read(spark, data_dir, "labels")
    model = toxicity.train(documents, labels.where(remainder("doc_id", 5) != 0))
    return toxicity.classify(documents, model).withColumn("held_out", remainder("doc_id", 5) == 0)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learned from four fifths of the labelled ones."""
    documents, labels = read(spark, data_dir, "documents"), read(spark, data_dir, "labels")
    model = quality.train(documents, labels.where(remainder("doc_id", 5) != 0))
    scored = quality.score(documents, model)
    return scored.select("doc_id", (remainder("doc_id", 5) == 0).alias("held_out"), "score", "predicted")


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents repeat another one's text, and which of each group is kept."""
    return exact_dedup.duplicate_groups(read(spark, data_dir, "documents"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document."""
    return personal_data.personal_data(read(spark, data_dir, "documents"))


def piece_model() -> str:
    """The SentencePiece model in the folder named by TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def tokenized_documents(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """SentencePiece ids of every document, checked by decoding them again."""
    documents = read(spark, data_dir, "documents").select("doc_id", "text")
    return pieces.encode_documents(documents, model_path or piece_model()).drop("text")


def training_sequences(spark: SparkSession, data_dir: str, key: str = "epoch-1",
                       model_path: str | None = None) -> DataFrame:
    """All documents written as shards in training order, with the place of every sequence."""
    folder = f"{shared_folder(spark)}/training-{key}"
    return training_order.write_in_training_order(read(spark, data_dir, "documents"), folder, key,
                                                  model_path or piece_model())


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents hold which benchmark items."""
    return decontamination.contaminated(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of near-duplicates that every document belongs to."""
    return near_dedup.near_duplicate_classes(read(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document once passages that also occur earlier are removed."""
    return repeats.remove_repeats(read(spark, data_dir, "documents")).drop("kept_text")


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document a mix of one and a half times the corpus takes."""
    return mixing.mix_sources(read(spark, data_dir, "documents"))
