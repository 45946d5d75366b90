"""Structured Streaming over arriving bars.

* :func:`rollup_stream` rolls one-minute and fifteen-minute bars into
  thirty-minute buckets per (symbol, interval), emitting a bucket once the
  watermark (one hour behind the newest bar) passes its end.  State holds
  only open buckets.
* :func:`latest_price_stream` keeps each symbol's newest close; its state is
  one row per symbol, published as changed rows with a full copy now and then.

Both read a folder of Parquet files as they appear and keep their progress
in a checkpoint, so a restart resumes without emitting anything twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.functions.numbers import is_missing
from tickerlake.plans.sinks import list_dirs, path_exists, write_marker


def read_stream(spark: SparkSession, source_dir: str, schema, file_glob: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of a folder, oldest first."""
    reader = spark.readStream.schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def rollup_stream(bars: DataFrame, width: str = "30 minutes", lateness: str = "1 hour",
                  intervals=("1m", "15m")) -> DataFrame:
    """Closed buckets of arriving bars; rows behind the watermark are dropped.

    The watermark only moves between micro-batches.  Where the rows carry
    ``newest_seen``, the newest ts that had arrived before them, rows that
    came too late within their own batch are dropped as well.
    """
    b = (bars.filter(F.col("interval").isin(*intervals)).withWatermark("ts", lateness)
         .withColumn("w", F.window("ts", width)))
    if "newest_seen" in bars.columns:
        closed = F.col("w.end") <= F.col("newest_seen") - F.expr(f"INTERVAL {lateness}")
        b = b.filter(~F.coalesce(closed, F.lit(False)))
    # Ties on ts: the row fetched last wins, for the first open as for the last close.
    first_key = F.struct((-F.unix_micros("ts")).alias("t"), "fetched_at", "source")
    last_key = F.struct("ts", "fetched_at", "source")
    agg = b.groupBy("symbol", "interval", "w").agg(
        F.max_by("open", F.when(F.col("open").isNotNull(), first_key)).alias("open"),
        F.max("high").alias("high"), F.min("low").alias("low"),
        F.max_by("close", F.when(F.col("close").isNotNull(), last_key)).alias("close"),
        F.coalesce(F.sum("volume"), F.lit(0)).cast("long").alias("volume"),
        F.count(F.lit(1)).alias("n_bars"))
    return agg.select("symbol", "interval", F.col("w.start").alias("bucket_start"), "open",
                      "high", "low", "close", "volume", "n_bars")


def run_rollup(spark: SparkSession, source_dir: str, sink_dir: str, checkpoint_dir: str,
               file_glob: str | None = None, max_files_per_trigger: int | None = 1) -> DataFrame:
    """Process all available bar files into the bucket sink, then stop; returns the sink."""
    schema = spark.read.option("pathGlobFilter", file_glob or "*").parquet(source_dir).schema
    stream = rollup_stream(read_stream(spark, source_dir, schema, file_glob,
                                       max_files_per_trigger))
    q = (stream.writeStream.outputMode("append").format("parquet")
         .option("checkpointLocation", checkpoint_dir)
         .trigger(availableNow=True).start(sink_dir))
    q.awaitTermination()
    return spark.read.parquet(sink_dir)


def latest_price_stream(bars: DataFrame) -> DataFrame:
    """Per symbol the close of the newest bar (ties: fetched_at, source, close)."""
    best = (bars.filter(~is_missing("close")).groupBy("symbol")
            .agg(F.max(F.struct("ts", "fetched_at", "source", "close")).alias("b")))
    return best.select("symbol", F.col("b.ts").alias("ts"), F.col("b.close").alias("close"))


LATEST_SCHEMA = "symbol string, ts timestamp, close double"


def _finished(spark: SparkSession, folder: str) -> list[int]:
    """Numbers of the finished batches in a folder, in order."""
    return sorted(int(d.removeprefix("batch=")) for d in list_dirs(spark, folder)
                  if d.startswith("batch=") and path_exists(spark, f"{folder}/{d}/_COMMITTED"))


def _write_batch(rows: DataFrame, folder: str, batch_id: int) -> None:
    """Write one batch, again if a crash left a part of it, and mark it finished."""
    target = f"{folder}/batch={batch_id}"
    rows.write.mode("overwrite").parquet(target)
    write_marker(rows.sparkSession, f"{target}/_COMMITTED")


def _publish(table_dir: str, compact_every: int):
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        _write_batch(batch, f"{table_dir}/changes", batch_id)
        last = max((b for b in _finished(spark, f"{table_dir}/full") if b < batch_id), default=-1)
        if batch_id - last >= compact_every:
            _write_batch(read_latest_prices(spark, table_dir, batch_id), f"{table_dir}/full", batch_id)
    return write


def read_latest_prices(spark: SparkSession, table_dir: str, upto: int | None = None) -> DataFrame:
    """The latest price per symbol after the newest finished batch, or after batch ``upto``.

    Reads the newest full copy and the changes since; a symbol's later row stands.
    """
    found = {kind: [b for b in _finished(spark, f"{table_dir}/{kind}") if upto is None or b <= upto]
             for kind in ("full", "changes")}
    full = max(found["full"], default=-1)
    since = [b for b in found["changes"] if b > full]
    if full < 0 and not since:
        raise FileNotFoundError(f"no published state under {table_dir}")
    paths = [f"{table_dir}/changes/batch={b}" for b in since]
    if full >= 0:
        paths.append(f"{table_dir}/full/batch={full}")
    number = F.regexp_extract(F.input_file_name(), "/batch=([0-9]+)/[^/]*$", 1).cast("long")
    rows = spark.read.schema(LATEST_SCHEMA).parquet(*paths).withColumn("batch", number)
    last = rows.groupBy("symbol").agg(F.max(F.struct("batch", "ts", "close")).alias("b"))
    return last.select("symbol", "b.ts", "b.close")


def run_latest_prices(spark: SparkSession, source_dir: str, table_dir: str, checkpoint_dir: str,
                      file_glob: str | None = None, max_files_per_trigger: int | None = None,
                      compact_every: int = 20) -> DataFrame:
    """Keep the per-symbol table current over all available files, then stop.

    Each micro-batch writes only the symbols it has bars of.  Every
    ``compact_every`` batches the table is written whole once, so readers
    open one full copy and fewer than that many small ones.  Older copies
    are left to the table's owner.
    """
    schema = spark.read.option("pathGlobFilter", file_glob or "*").parquet(source_dir).schema
    stream = latest_price_stream(read_stream(spark, source_dir, schema, file_glob,
                                             max_files_per_trigger))
    q = (stream.writeStream.outputMode("update").foreachBatch(_publish(table_dir, compact_every))
         .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start())
    q.awaitTermination()
    return read_latest_prices(spark, table_dir)
