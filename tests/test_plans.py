"""Plan shapes: Python only where pages are parsed, every window partitioned, filters pushed."""

import contextlib
import io
import re

import pytest

from tickerlake.plans import jobs

# Jobs whose input needs the HTML or embedded-state parser.
PARSED = {"html_tables_job", "company_ratios", "key_stats", "valuation_measures", "holder_tables",
          "analyst_estimates", "market_tables", "top_market_cap", "index_members", "quote_table",
          "parse_magnitudes", "parse_percents", "metric_lookup", "sector_median", "daily_screen",
          "embedded_store", "company_info", "unwrap_values", "website_domains", "option_tables",
          "fundamentals_snapshot", "company_metrics"}
BATCH_JOBS = ["dedupe_bars", "clean_bars", "auto_adjust", "back_adjust", "history_range",
              "regular_session", "resample_bars", "calendar_bars", "realign_bars", "latest_price",
              "bar_coverage", "exchange_time", "business_days_ago", "moving_average",
              "trailing_volume_median", "screen_cross_above", "screen_hits", "screen_backtest",
              "merge_listings", "universe_difference", "exchange_symbols", "normalize_symbols",
              "scan_payloads", "chart_bars", "chart_errors", "price_history", "bars_with_actions",
              "option_chain", "option_expirations", "quote_history", "offset_bars",
              "symbol_directory", "isin_lookup", "top_movers", "financial_statements", "earnings_history",
              "esg_scores", "earnings_calendar", "recommendations", "latest_statement_items",
              "period_growth", "title_labels"] + sorted(PARSED)


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("extended")
    return buf.getvalue()


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_plan_shape(spark, sf001, name):
    text = plan_text(getattr(jobs, name)(spark, sf001))
    physical = text.split("== Physical Plan ==", 1)[1]
    assert "BatchEvalPython" not in physical and "ArrowEvalPython" not in physical
    if name not in PARSED:
        assert "MapInPandas" not in physical and "MapInArrow" not in physical
    for spec in re.findall(r"Window \[.*?\], \[(.*?)\], \[", physical):
        assert spec.strip(), f"{name}: window without a partition key"


def test_scan_pushes_filters_and_prunes(spark, sf001):
    text = plan_text(jobs.screen_volume_dry(spark, sf001, as_of="2026-06-30"))
    assert "PushedFilters: [IsNotNull(interval), IsNotNull(ts), EqualTo(interval,1d), LessThan(ts," \
        in text.replace("\n", " ") or "EqualTo(interval,1d)" in text
    text = plan_text(jobs.latest_price(spark, sf001))
    read = re.findall(r"ReadSchema: (struct<[^>]*>)", text)
    assert read and all("open" not in r and "adj_close" not in r for r in read)


def test_newest_payloads_broadcast_only_under_the_bound(spark, odd, monkeypatch):
    from tickerlake.sources import payloads as SP
    p = spark.read.parquet(f"{odd}/payloads.parquet")
    small = SP.newest_payloads(p, "quote_page")
    assert "strategy=broadcast" in small._jdf.queryExecution().analyzed().toString()
    want = sorted(r.payload_id for r in small.select("payload_id").collect())
    monkeypatch.setattr(SP, "MAX_BROADCAST_IDS", 0)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        big = SP.newest_payloads(p, "quote_page")
        assert "strategy=broadcast" not in big._jdf.queryExecution().analyzed().toString()
        got = sorted(r.payload_id for r in big.select("payload_id").collect())
        assert "SortMergeJoin" in big._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert got == want and want
