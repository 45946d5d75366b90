"""Prices, dates and responses at the edges of what feeds deliver."""

import datetime as dt
import json
import os
import time

import pytest
from pyspark.sql import functions as F

from tickerlake.operators.bars import day_after, price_panel
from tickerlake.operators.history import price_history
from tickerlake.operators.pages import quote_table
from tickerlake.operators.windows import moving_average
from tickerlake.plans import jobs
from tickerlake.plans.sinks import write_snapshot
from tickerlake.sources.feeds import offset_bars


@pytest.mark.parametrize("price", [1.2345e-7, 2e12, 31.5])
def test_moving_average_of_small_and_large_prices(spark, price):
    bars = spark.createDataFrame([("A", dt.datetime(2025, 1, d), price) for d in range(1, 9)],
                                 "symbol string, ts timestamp, adj_close double")
    assert [r.ma for r in moving_average(bars, 4).collect()] == pytest.approx([price] * 8, rel=1e-9)


@pytest.mark.parametrize("zone", ["UTC", "Asia/Tokyo", "America/New_York"])
def test_day_bounds_do_not_follow_the_local_zone(spark, zone):
    before = os.environ.get("TZ")
    try:
        os.environ["TZ"] = zone
        time.tzset()
        got = spark.range(1).select(F.unix_seconds(day_after(dt.date(2026, 12, 30)))).first()[0]
    finally:
        os.environ.pop("TZ") if before is None else os.environ.update(TZ=before)
        time.tzset()
    assert got == int(dt.datetime(2026, 12, 31, tzinfo=dt.timezone.utc).timestamp())


def chart(error=None, close=(1.0,), stamps=(1735828200,)):
    # A made-up response with equal prices in every array.
    quote = {k: list(close) for k in ("open", "high", "low", "close")} | {"volume": [5] * len(stamps)}
    result = [{"meta": {"exchangeTimezoneName": "UTC", "priceHint": 2}, "timestamp": list(stamps),
               "indicators": {"quote": [quote]}}]
    return json.dumps({"chart": {"result": None if error else result, "error": error}})


def test_overlong_feed_times_are_dropped(spark):
    lines = ["header"] * 7 + ["a" + "9" * 23 + ",1,1,1,1,1", "a1735828200,1,1,1,1,1", "2,1,1,1,1,1"]
    feed = spark.createDataFrame([(1, "A", "intraday_feed", dt.datetime(2025, 2, 1), "\n".join(lines))],
                                 "payload_id long, symbol string, kind string, fetched_at timestamp, body string")
    assert [r.line_no for r in offset_bars(feed).orderBy("line_no").collect()] == [9, 10]


def test_large_quote_price_keeps_its_number(spark):
    rows = spark.createDataFrame([("A", 0, ["Open", "1.5"])], "symbol string, table_pos int, cells array<string>")
    prices = spark.createDataFrame([("A", 12345678.5)], "symbol string, close double")
    got = {r.attribute: (r.value_text, r.value_num) for r in quote_table(rows, prices, prices.select("symbol")).collect()}
    assert got["Quote Price"] == ("12345678.5", 12345678.5)


def test_snapshot_of_an_escaped_universe_is_skipped_on_the_second_run(spark, tmp_path):
    data = spark.createDataFrame([("FTSE:350", "A")], "universe string, symbol string")
    day = dt.date(2026, 1, 2)
    assert write_snapshot(data, str(tmp_path), day, ("universe",)) == ["FTSE:350"]
    assert write_snapshot(data, str(tmp_path), day, ("universe",)) == []


def test_panel_names_fields_that_hold_an_underscore(spark):
    daily = spark.createDataFrame([("AAA", dt.datetime(2025, 1, 1), 1.0, 2.0)],
                                  "symbol string, ts timestamp, close double, adj_close double")
    got = price_panel(daily, ["AAA"], "close,adj_close").first().asDict()
    assert (got["close_AAA"], got["adj_close_AAA"]) == (1.0, 2.0)


def test_streams_read_tables_of_several_files(spark, sf001, tmp_path):
    for table in ("payloads", "bar_feed"):
        spark.read.parquet(f"{sf001}/{table}.parquet").repartition(3).write.parquet(f"{tmp_path}/{table}.parquet")
    for job in (jobs.incremental_ingest, jobs.stream_latest_price):
        one, several = job(spark, sf001), job(spark, str(tmp_path))
        assert one.count() == several.count() and one.exceptAll(several).isEmpty()
