"""Sector ranks, return medians and the history of stored bars against plain recomputations."""

import datetime as dt
import json
from statistics import median

import pytest
from pyspark.sql import functions as F

from tickerlake.operators.returns import grouped_median
from tickerlake.plans import jobs
from tickerlake.plans.bar_store import bar_history, bars_as_of, merge_feed, read_bars

from .compare import spark_rows


def test_grouped_median_is_exact(spark):
    groups = {"odd": [3.0, -1.0, 2.0], "even": [0.00001, 0.00002, 0.00004, 7.0], "far": [-5.0, 5.5],
              "one": [0.25], "ties": [1.0] * 5 + [2.0] * 5}
    rows = spark.createDataFrame([(k, v) for k, values in groups.items() for v in values], "k string, v double")
    got = {r["k"]: r["median"] for r in grouped_median(rows, ["k"], "v").collect()}
    assert got == {k: median(v) for k, v in groups.items()}


def test_history_gives_the_table_after_every_merge(spark, odd, tmp_path):
    feed = spark.read.parquet(f"{odd}/bar_feed.parquet").filter(F.col("symbol") < "D")
    day = F.to_date("fetched_at")
    days = [r[0] for r in feed.select(day).distinct().orderBy(day).collect()]
    cut = len(days) // 2
    history = bar_history(feed)
    merge_feed(spark, str(tmp_path), feed.filter(day <= F.lit(days[cut - 1])))
    assert spark_rows(bars_as_of(history, cut)) == spark_rows(read_bars(spark, str(tmp_path)))
    merge_feed(spark, str(tmp_path), feed.filter(day > F.lit(days[cut - 1])))
    assert spark_rows(bars_as_of(history, len(days))) == spark_rows(read_bars(spark, str(tmp_path)))
    again = feed.unionByName(feed.filter(day == F.lit(days[0])))
    assert spark_rows(bar_history(again)) == spark_rows(history)


def test_sector_ranking_covers_every_metric_with_a_value(spark, odd):
    metrics = jobs.company_metrics(spark, odd).filter(F.trim("sector") != "")
    numbers = [f.name for f in metrics.schema if f.dataType.typeName() == "double"]
    values = sum(r[c] is not None for r in metrics.collect() for c in numbers)
    assert jobs.sector_ranking(spark, odd).count() == values
