"""What the different sources say about the same security: closing prices and master data."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlake.functions.dates import local_time
from tickerlake.functions.text import clean_symbol
from tickerlake.operators.universe import symbol_classification, symbol_zones
from tickerlake.sources.chart import chart_bars, decode_chart
from tickerlake.sources.feeds import isin_lookup, quote_history, symbol_directory
from tickerlake.sources.payloads import newest_payloads, of_kind


def price_reconciliation(bar_feed: DataFrame, listings: DataFrame, payloads: DataFrame) -> DataFrame:
    """Raw closes of the feed, chart responses and legacy quotes side by side per local date.

    Per source the newest fetch of a symbol and date counts, then the greatest close.  `spread`
    is the gap between the extreme closes as a share of the lowest.
    """
    fetched = payloads.select("payload_id", "fetched_at").distinct()
    feed = (bar_feed.filter(F.col("interval") == "1d").join(symbol_zones(listings), "symbol", "left")
            .withColumn("trade_date", F.to_date(local_time("ts", F.coalesce("zone", F.lit("UTC"))))))
    daily = F.get(F.col("doc.chart.result"), 0)["meta"]["dataGranularity"] == "1d"
    chart = (chart_bars(decode_chart(payloads).filter(daily)).join(fetched, "payload_id")
             .withColumn("trade_date", F.to_date(local_time("ts", F.coalesce("exchange_tz", F.lit("UTC"))))))
    legacy = quote_history(payloads).join(fetched, "payload_id")
    sources = {"feed_close": feed, "chart_close": chart, "legacy_close": legacy}
    rows = reduce(DataFrame.unionByName, [
        df.select(F.lit(name).alias("source"), clean_symbol("symbol").alias("symbol"), "trade_date", "fetched_at",
                  "close") for name, df in sources.items()])
    rows = rows.filter((F.col("symbol") != "") & F.col("trade_date").isNotNull()
                       & F.col("close").isNotNull() & ~F.isnan("close"))
    newest = F.struct("fetched_at", "close")
    closes = rows.groupBy("symbol", "trade_date").agg(
        *[F.max(F.when(F.col("source") == name, newest))["close"].alias(name) for name in sources])
    low, high = F.least(*sources), F.greatest(*sources)
    count = reduce(lambda a, b: a + b, [F.col(name).isNotNull().cast("int") for name in sources])
    closes = closes.withColumn("n_sources", count)
    return closes.withColumn("spread", F.when((F.col("n_sources") > 1) & (low > 0),
                                              F.when(low == high, F.lit(0.0)).otherwise((high - low) / low)))


def instrument_master(listings: DataFrame, payloads: DataFrame, bar_feed: DataFrame) -> DataFrame:
    """One row per symbol known to any source; what no source tells is NULL.

    Every source is reduced to one row per symbol first, and one aggregation brings them together.
    """
    listings = listings.withColumns({"symbol": clean_symbol("symbol"), "sector": F.trim("sector"),
                                     "industry": F.trim("industry")})
    payloads = payloads.withColumn("symbol", clean_symbol("symbol"))
    zone = F.get_json_object("body", "$.chart.result[0].meta.exchangeTimezoneName")
    parts = [
        listings.groupBy("symbol").agg(
            F.min("company_name").alias("listed_name"), F.min("exchange_tz").alias("listed_tz"),
            F.array_sort(F.collect_set("universe")).alias("universes")),
        symbol_classification(listings).select("symbol", F.struct("sector", "industry").alias("class")),
        payloads.select("symbol").distinct(),
        symbol_directory(payloads).groupBy(clean_symbol("symbol").alias("symbol")).agg(
            F.min(F.nullif("security_name", F.lit(""))).alias("directory_name"), F.lit(True).alias("in_directory")),
        of_kind(payloads, "chart").withColumn("zone", zone).filter(F.col("zone") != "").groupBy("symbol").agg(
            F.max(F.struct("fetched_at", "payload_id", "zone"))["zone"].alias("chart_tz")),
        isin_lookup(newest_payloads(payloads, "isin_search")),
        bar_feed.groupBy(clean_symbol("symbol").alias("symbol")).agg(
            F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")),
    ]
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts).filter(F.col("symbol") != "")
    merged = rows.groupBy("symbol").agg(*[F.max(c).alias(c) for c in rows.columns if c != "symbol"])
    return merged.select(
        "symbol", F.coalesce("listed_name", "directory_name").alias("company_name"), "class.sector",
        "class.industry", F.coalesce("chart_tz", "listed_tz").alias("exchange_tz"), "isin",
        F.coalesce("universes", F.array().cast("array<string>")).alias("universes"),
        F.coalesce("in_directory", F.lit(False)).alias("in_directory"), "first_ts", "last_ts")
