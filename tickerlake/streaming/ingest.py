"""Incremental decoding of chart payloads into a stored bars table.

Payload files are read as a stream; each new file is decoded once into the
Parquet sink, whose commit log together with the checkpoint guarantees that
a restart neither skips nor repeats a file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.sources.chart import chart_bars, decode_chart
from tickerlake.streaming.bars import read_stream

QUOTE_VALUES = ("open", "high", "low", "close", "volume")


def chart_bar_stream(payloads: DataFrame) -> DataFrame:
    """Bars of arriving chart payloads; rows with all five quote values NULL are dropped."""
    bars = chart_bars(decode_chart(payloads))
    all_null = None
    for c in QUOTE_VALUES:
        m = F.col(c).isNull()
        all_null = m if all_null is None else all_null & m
    return bars.filter(~all_null).select("payload_id", "pos", "symbol", "ts", "open", "high",
                                         "low", "close", "adj_close", "volume")


def run_ingest(spark: SparkSession, source_dir: str, store_dir: str, checkpoint_dir: str,
               file_glob: str | None = None,
               max_files_per_trigger: int | None = None) -> DataFrame:
    """Decode every payload file not yet processed into ``store_dir``, then stop."""
    schema = spark.read.option("pathGlobFilter", file_glob or "*").parquet(source_dir).schema
    stream = chart_bar_stream(read_stream(spark, source_dir, schema, file_glob,
                                          max_files_per_trigger))
    q = (stream.writeStream.outputMode("append").format("parquet")
         .option("checkpointLocation", checkpoint_dir)
         .trigger(availableNow=True).start(store_dir))
    q.awaitTermination()
    return spark.read.parquet(store_dir)
