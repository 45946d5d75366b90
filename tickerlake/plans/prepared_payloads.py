"""Saved responses, prepared once for all jobs.

A prepared table holds every response with what jobs otherwise work out from its body each
time: whether it is usable, the length of its bars, and the rows of its HTML tables.  It is a
folder of its own beside the other tables, ``payloads.prepared``, and jobs read it instead of
``payloads.parquet`` when it is there.  Finding the newest usable response then reads narrow
columns only, and page jobs read parsed rows.

:func:`prepare` adds the responses that the table does not hold yet, told by ``payload_id``.
Rows are divided by kind, so a job opens only the files of the kinds it wants.
"""

from __future__ import annotations

import uuid

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.plans.commit_log import append, entries
from tickerlake.plans.sinks import _fs_path
from tickerlake.sources.batches import pieces
from tickerlake.sources.chart import bar_interval, has_timestamps
from tickerlake.sources.embedded import STORE_MARKER
from tickerlake.sources.html import TABLE_ROW, parsed_tables
from tickerlake.sources.payloads import _small_or_plain

COLUMNS = "payload_id long, symbol string, fetched_at timestamp, body string"
ADDED = f"usable boolean, bar_interval string, tables array<{TABLE_ROW}>"


def _with_tables(batches):
    for batch in pieces(batches):
        yield pa.RecordBatch.from_arrays([*batch.columns, parsed_tables(batch["body"])],
                                         [*batch.schema.names, "tables"])


def _prepared(payloads: DataFrame) -> DataFrame:
    chart, page = F.col("kind") == "chart", F.col("kind").endswith("_page")
    rows = payloads.select(
        "payload_id", "symbol", "fetched_at", "body", "kind",
        F.when(chart, has_timestamps()).when(F.col("kind") == "quote_page", F.col("body").contains(STORE_MARKER))
        .otherwise(F.lit(True)).alias("usable"), F.when(chart, bar_interval()).alias("bar_interval"))
    schema = f"{COLUMNS}, kind string, {ADDED}"
    none = F.lit(None).cast(f"array<{TABLE_ROW}>").alias("tables")
    return rows.filter(~page).select("*", none).unionByName(rows.filter(page).mapInArrow(_with_tables, schema))


def prepare(spark: SparkSession, payloads: DataFrame, store: str) -> int:
    """Add new responses to the table at ``store``; returns how many there were.

    Only new responses are read and parsed.  Of runs at the same time the first to finish wins, and
    the others start again with what it left.
    """
    store = store.rstrip("/")
    while True:
        done = entries(spark, f"{store}/commits")
        known = _read(spark, store, list(done.values())).select("payload_id")
        new = payloads.select("payload_id").join(known, "payload_id", "left_anti").distinct().checkpoint()
        n = new.count()
        if not n:
            return 0
        batch = f"{store}/rows/batch={uuid.uuid4().hex}"
        fresh = payloads.join(_small_or_plain(new), "payload_id", "left_semi").dropDuplicates(["payload_id"])
        _prepared(fresh).write.partitionBy("kind").parquet(batch)
        if append(spark, f"{store}/commits", done, batch.rsplit("=", 1)[1]):
            return n
        fs, path = _fs_path(spark, batch)
        fs.delete(path, True)


def _read(spark: SparkSession, store: str, batches: list[str]) -> DataFrame:
    schema = f"{COLUMNS}, {ADDED}, batch string, kind string"
    if not batches:
        return spark.createDataFrame([], schema).drop("batch")
    fs, base = _fs_path(spark, f"{store}/rows")
    return (spark.read.schema(schema).option("basePath", fs.makeQualified(base).toString())
            .parquet(*[f"{store}/rows/batch={b}" for b in batches]).drop("batch"))


def read_prepared(spark: SparkSession, store: str) -> DataFrame:
    """All prepared responses."""
    store = store.rstrip("/")
    return _read(spark, store, list(entries(spark, f"{store}/commits").values()))
