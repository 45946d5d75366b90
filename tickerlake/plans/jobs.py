"""Jobs: one function per query, each reading a folder of tables.

Every job takes ``(spark, data_dir, **params)`` and returns a lazy DataFrame,
so callers can ``explain()`` it, write it with a sink, or collect a sample.
``data_dir`` holds ``bar_feed``, ``payloads``, ``listings``, ``watchlists``
and ``session_hours`` as ``<name>.parquet``.

Dates default to the data: when ``as_of`` is not given, it is the latest
UTC date of a daily bar, found with one small aggregate.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.functions.dates import business_days_ago as weekdays_ago
from tickerlake.functions.dates import weekdays_between
from tickerlake.functions.text import title_label
from tickerlake.operators import bars as B
from tickerlake.operators import pages as P
from tickerlake.operators import screens as S
from tickerlake.operators import universe as U
from tickerlake.operators import windows as W
from tickerlake.plans.sinks import path_exists
from tickerlake.sources.html import html_rows, html_tables
from tickerlake.sources.payloads import newest_payloads, of_kind
from tickerlake.sources.payloads import scan_payloads as _scan_payloads
from tickerlake.sources.tables import read_table


def _tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [_payloads(spark, data_dir) if n == "payloads" else read_table(spark, data_dir, n) for n in names]


def _payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saved responses, from the prepared table where the folder has one."""
    from tickerlake.plans.prepared_payloads import read_prepared
    prepared = f"{data_dir.rstrip('/')}/payloads.prepared"
    if path_exists(spark, prepared):
        return read_prepared(spark, prepared)
    return read_table(spark, data_dir, "payloads")


def prepare_payloads(spark, data_dir, source=None):
    """Add the responses of ``source`` that are new to the folder's prepared table; returns their number.

    ``source`` is a Parquet table, by default the folder's own ``payloads``.
    """
    from tickerlake.plans.prepared_payloads import prepare
    payloads = spark.read.parquet(source) if source else read_table(spark, data_dir, "payloads")
    return prepare(spark, payloads, f"{data_dir.rstrip('/')}/payloads.prepared")


def _as_date(value) -> dt.date | None:
    if value is None or isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def latest_bar_date(bar_feed: DataFrame) -> dt.date:
    """UTC date of the newest daily bar (one scalar brought to the driver)."""
    row = bar_feed.filter(F.col("interval") == "1d").agg(F.to_date(F.max("ts")).alias("m")).first()
    if row is None or row["m"] is None:
        return dt.date.today()
    return row["m"]


def _resolve_as_of(bar_feed: DataFrame, as_of) -> dt.date:
    return _as_date(as_of) or latest_bar_date(bar_feed)


def _date_range(bar_feed: DataFrame, period: str, start, end, as_of) -> tuple:
    """Bounds of a history request; the newest bar's date stands in for a missing end."""
    end, as_of = _as_date(end), _as_date(as_of)
    if as_of is None and (end is None or period == "ytd"):
        as_of = latest_bar_date(bar_feed)
    return B.period_bounds(period, _as_date(start), end, as_of)


# ---------------------------------------------------------------- bars


def dedupe_bars(spark, data_dir):
    """One row per (symbol, interval, ts): the last revision to arrive."""
    (bar_feed,) = _tables(spark, data_dir, "bar_feed")
    return B.latest_revision(bar_feed)


def clean_bars(spark, data_dir):
    """Every feed row without a missing price; NULL volume as 0."""
    (bar_feed,) = _tables(spark, data_dir, "bar_feed")
    return B.clean_bars(bar_feed)


def auto_adjust(spark, data_dir):
    """Daily bars adjusted for dividends and splits, close replaced by adjusted close."""
    (bar_feed,) = _tables(spark, data_dir, "bar_feed")
    out = B.auto_adjust(B.daily_bars(bar_feed, by_symbol=False))
    return out.select("symbol", "ts", "open", "high", "low", "close", "volume")


def back_adjust(spark, data_dir):
    """Daily bars with open, high and low scaled by adjusted close over close."""
    (bar_feed,) = _tables(spark, data_dir, "bar_feed")
    out = B.back_adjust(B.daily_bars(bar_feed, by_symbol=False))
    return out.select("symbol", "ts", "open", "high", "low", "close", "volume")


def history_range(spark, data_dir, period="1mo", start=None, end=None, as_of=None):
    """Daily bars within a date range or a period counted back from the end."""
    (bar_feed,) = _tables(spark, data_dir, "bar_feed")
    lo, hi = _date_range(bar_feed, period, start, end, as_of)
    daily = B.history_range(bar_feed.filter(F.col("interval") == "1d"), lo, hi)
    out = B.latest_revision(daily.drop("interval"), ("symbol", "ts"))
    return out.select("symbol", "ts", "open", "high", "low", "close", "adj_close", "volume")


def _intraday(bar_feed: DataFrame) -> DataFrame:
    return B.latest_revision(bar_feed.filter(F.col("interval").isin("1m", "15m")))


def regular_session(spark, data_dir, prepost=False):
    """Intraday bars inside the exchange's regular session (or any session with prepost)."""
    bar_feed, listings, sessions = _tables(spark, data_dir, "bar_feed", "listings",
                                           "session_hours")
    return B.regular_session(_intraday(bar_feed), U.symbol_zones(listings), sessions, prepost)


def resample_bars(spark, data_dir, source_interval="15m", width_minutes=30):
    """Intraday bars of one interval rolled into wider bars."""
    (bar_feed,) = _tables(spark, data_dir, "bar_feed")
    return B.resample_bars(bar_feed.filter(F.col("interval") == source_interval),
                           width_minutes)


def calendar_bars(spark, data_dir, unit="1wk"):
    """Daily bars rolled into weekly, monthly or quarterly bars in local dates."""
    bar_feed, listings = _tables(spark, data_dir, "bar_feed", "listings")
    # Hashing daily bars on symbol once serves the revision pick and the
    # (symbol, period) rollup, so the feed is shuffled a single time.
    return B.calendar_bars(B.daily_bars(bar_feed), U.symbol_zones(listings), unit)


def realign_bars(spark, data_dir):
    """Every symbol on the timestamps of the symbol with the longest daily history."""
    (bar_feed,) = _tables(spark, data_dir, "bar_feed")
    return B.realign_bars(B.daily_bars(bar_feed))


def latest_price(spark, data_dir):
    """Raw close of each symbol's latest bar."""
    (bar_feed,) = _tables(spark, data_dir, "bar_feed")
    return B.latest_price(bar_feed)


def bar_coverage(spark, data_dir):
    """Data-quality summary of the feed per symbol and interval."""
    (bar_feed,) = _tables(spark, data_dir, "bar_feed")
    return B.bar_coverage(bar_feed)


def exchange_time(spark, data_dir):
    """Every feed row with its exchange zone, local wall time and local date."""
    bar_feed, listings = _tables(spark, data_dir, "bar_feed", "listings")
    return B.exchange_time(bar_feed, U.symbol_zones(listings))


def business_days_ago(spark, data_dir, n=101):
    """For each daily-bar date, the weekday n weekdays earlier."""
    (bar_feed,) = _tables(spark, data_dir, "bar_feed")
    dates = (bar_feed.filter(F.col("interval") == "1d")
             .select(F.to_date("ts").alias("trade_date")).distinct())
    start = weekdays_ago("trade_date", n)
    return dates.select("trade_date", start.alias("start_date"),
                        weekdays_between(start, "trade_date").alias("weekdays_between"))


# ---------------------------------------------------------------- windows and screens


def moving_average(spark, data_dir, n=100):
    """Per daily bar: adjusted close, its n-bar mean, and both one bar earlier."""
    (bar_feed,) = _tables(spark, data_dir, "bar_feed")
    return W.moving_average(B.screen_bars(bar_feed), n)


def trailing_volume_median(spark, data_dir):
    """Per daily bar: exact medians of the previous 6 and 20 volumes."""
    (bar_feed,) = _tables(spark, data_dir, "bar_feed")
    return W.trailing_volume_median(B.screen_bars(bar_feed))


def _features(bar_feed: DataFrame, as_of) -> DataFrame:
    return S.latest_features(B.screen_bars(bar_feed, _resolve_as_of(bar_feed, as_of)))


def screen_cross_above(spark, data_dir, as_of=None):
    """Symbols whose adjusted close crossed above its 100-bar mean on the latest bar."""
    (bar_feed,) = _tables(spark, data_dir, "bar_feed")
    return S.screen(_features(bar_feed, as_of), "cross_above").select(
        "symbol", "ts", "adj_close", "ma", "adj_close_prev", "ma_prev")


def screen_near_rising(spark, data_dir, as_of=None):
    """Symbols whose latest adjusted close lies within 2% of a rising 100-bar mean."""
    (bar_feed,) = _tables(spark, data_dir, "bar_feed")
    return S.screen(_features(bar_feed, as_of), "near_rising").select(
        "symbol", "ts", "adj_close", "ma", "ma_prev")


def screen_near_falling(spark, data_dir, as_of=None):
    """Symbols whose latest adjusted close lies within 2% of a flat or falling mean."""
    (bar_feed,) = _tables(spark, data_dir, "bar_feed")
    return S.screen(_features(bar_feed, as_of), "near_falling").select(
        "symbol", "ts", "adj_close", "ma", "ma_prev")


def screen_volume_spike(spark, data_dir, as_of=None):
    """Symbols whose latest volume exceeds 3x the median of the previous six."""
    (bar_feed,) = _tables(spark, data_dir, "bar_feed")
    return S.screen(_features(bar_feed, as_of), "volume_spike").select(
        "symbol", "ts", "volume", F.col("median_spike").alias("median_prev"))


def screen_volume_dry(spark, data_dir, as_of=None):
    """Symbols whose latest volume is below a third of the median of the previous twenty."""
    (bar_feed,) = _tables(spark, data_dir, "bar_feed")
    return S.screen(_features(bar_feed, as_of), "volume_dry").select(
        "symbol", "ts", "volume", F.col("median_dry").alias("median_prev"))


def screen_hits(spark, data_dir, as_of=None):
    """All five rules' latest-bar hits with company names, per universe listing the symbol."""
    bar_feed, listings = _tables(spark, data_dir, "bar_feed", "listings")
    hits = S.latest_hits(_features(bar_feed, as_of))
    return hits.join(U.universe_members(listings), "symbol").select(
        "universe", "rule", "symbol", "company_name")


def screen_backtest(spark, data_dir):
    """Hits per day and rule when the screens run on every bar of history."""
    (bar_feed,) = _tables(spark, data_dir, "bar_feed")
    return S.backtest_counts(S.screen_features(B.screen_bars(bar_feed)))


def _ratio_columns(payloads: DataFrame, symbols: DataFrame | None = None) -> DataFrame:
    """Company ratios of each symbol's newest ratios page, one row per symbol and label."""
    return P.company_ratios(html_rows(newest_payloads(payloads, "ratios_page", symbols=symbols)))


def daily_screen(spark, data_dir, as_of=None):
    """The daily report: latest-bar screen hits with listing names and fundamentals.

    The hits are found first, so that only their symbols' ratio pages are parsed.
    """
    bar_feed, listings, payloads = _tables(spark, data_dir, "bar_feed", "listings", "payloads")
    as_of = _resolve_as_of(bar_feed, as_of)
    hits = S.latest_hits(S.latest_features(B.screen_bars(bar_feed, as_of))).select(
        "symbol", "rule", "ts", "adj_close", "ma", "volume")
    if spark.sparkContext.getCheckpointDir():
        hits = hits.checkpoint()
    ratios = _ratio_columns(payloads, hits).groupBy("symbol").agg(
        F.max(F.when(F.col("attribute") == "P/E Ratio", F.col("value_num"))).alias("pe_ratio"),
        F.max(F.when(F.col("attribute") == "ROCE (%)", F.col("value_num"))).alias("roce"))
    out = (hits.join(U.universe_members(listings), "symbol")
           .join(ratios, "symbol", "left"))
    return out.select(F.lit(as_of).alias("as_of"), "universe", "rule", "symbol", "company_name",
                      "ts", "adj_close", "ma", "volume", "pe_ratio", "roce")


# ---------------------------------------------------------------- listings


def merge_listings(spark, data_dir):
    """Distinct union of listings on symbol, sector and industry."""
    (listings,) = _tables(spark, data_dir, "listings")
    return U.merge_listings(listings)


def universe_difference(spark, data_dir):
    """Broad-universe members not in the narrow one, as provider symbols."""
    (listings,) = _tables(spark, data_dir, "listings")
    return U.universe_difference(listings)


def exchange_symbols(spark, data_dir):
    """Exchange codes of listings mapped to provider symbols."""
    (listings,) = _tables(spark, data_dir, "listings")
    return U.exchange_symbols(listings)


def normalize_symbols(spark, data_dir):
    """Watch lists split into clean, distinct, upper-case symbols."""
    watchlists, listings = _tables(spark, data_dir, "watchlists", "listings")
    return U.normalize_symbols(watchlists, listings)


# ---------------------------------------------------------------- payloads and pages


def scan_payloads(spark, data_dir):
    """Newest saved response per symbol and kind, with the number of fetches."""
    (payloads,) = _tables(spark, data_dir, "payloads")
    return _scan_payloads(payloads)


def html_tables_job(spark, data_dir):
    """Every table row of every saved page."""
    (payloads,) = _tables(spark, data_dir, "payloads")
    return html_tables(payloads)


def company_ratios(spark, data_dir):
    """Label/value pairs of every ratios page."""
    (payloads,) = _tables(spark, data_dir, "payloads")
    return P.company_ratios(html_rows(of_kind(payloads, "ratios_page")))


def key_stats(spark, data_dir):
    """Stacked two-column tables of every statistics page."""
    (payloads,) = _tables(spark, data_dir, "payloads")
    return P.key_stats(html_rows(of_kind(payloads, "stats_page")))


def valuation_measures(spark, data_dir):
    """Valuation table cells of every statistics page."""
    (payloads,) = _tables(spark, data_dir, "payloads")
    return P.valuation_measures(html_rows(of_kind(payloads, "stats_page")))


def holder_tables(spark, data_dir):
    """Major, institutional and fund holders of every holders page."""
    (payloads,) = _tables(spark, data_dir, "payloads")
    return P.holder_tables(html_rows(of_kind(payloads, "holders_page")))


def analyst_estimates(spark, data_dir):
    """Analyst pages in long form."""
    (payloads,) = _tables(spark, data_dir, "payloads")
    return P.analyst_estimates(html_rows(of_kind(payloads, "analysts_page")))


def market_tables(spark, data_dir):
    """Cleaned mover and crypto tables."""
    (payloads,) = _tables(spark, data_dir, "payloads")
    return P.market_tables(html_rows(of_kind(payloads, "movers_page", "crypto_page")))


def top_market_cap(spark, data_dir, k=100):
    """The k largest assets by market cap on the newest crypto page."""
    from tickerlake.operators.rankings import top_market_cap as _top
    from tickerlake.sources.payloads import newest_document
    (payloads,) = _tables(spark, data_dir, "payloads")
    return _top(P.market_tables(html_rows(newest_document(payloads, "crypto_page"))), k)


def index_members(spark, data_dir):
    """Sorted symbols of the newest constituents page."""
    from tickerlake.sources.payloads import newest_document
    (payloads,) = _tables(spark, data_dir, "payloads")
    return P.index_members(html_rows(newest_document(payloads, "constituents_page")))


def quote_table(spark, data_dir):
    """Label/value list of each symbol's newest quote page plus its latest price."""
    payloads, bar_feed = _tables(spark, data_dir, "payloads", "bar_feed")
    rows = html_rows(newest_payloads(payloads, "quote_page"))
    symbols = of_kind(payloads, "quote_page").select("symbol")
    return P.quote_table(rows, B.latest_price(bar_feed), symbols)


def coerce_numbers(spark, data_dir):
    """Every data cell of every saved page: its text, and its number where it is one."""
    (payloads,) = _tables(spark, data_dir, "payloads")
    return P.coerce_cells(html_tables(payloads))


def parse_magnitudes(spark, data_dir):
    """Display numbers of statistics pages as numbers."""
    (payloads,) = _tables(spark, data_dir, "payloads")
    return P.magnitude_cells(html_rows(of_kind(payloads, "stats_page")))


def parse_percents(spark, data_dir, scale="fraction"):
    """Percent cells of holders and options pages as fractions or points."""
    (payloads,) = _tables(spark, data_dir, "payloads")
    return P.percent_cells(html_rows(of_kind(payloads, "holders_page", "options_page")), scale)


def _newest_key_stats(payloads: DataFrame) -> DataFrame:
    return P.key_stats(html_rows(newest_payloads(payloads, "stats_page")))


def metric_lookup(spark, data_dir, patterns=P.STATISTICS_PATTERNS):
    """Wanted statistics per symbol, found by label pattern on its newest statistics page."""
    (payloads,) = _tables(spark, data_dir, "payloads")
    return P.metric_lookup(_newest_key_stats(payloads), patterns)


def sector_median(spark, data_dir):
    """Median return on capital employed per sector."""
    (payloads,) = _tables(spark, data_dir, "payloads")
    return P.sector_median(_ratio_columns(payloads))


# ---------------------------------------------------------------- chart responses


def chart_bars(spark, data_dir):
    """One row per bar position of every chart response."""
    from tickerlake.sources import chart as C
    (payloads,) = _tables(spark, data_dir, "payloads")
    return C.chart_bars(C.decode_chart(payloads))


def chart_dividends(spark, data_dir):
    """Dated dividends of every chart response."""
    from tickerlake.sources import chart as C
    (payloads,) = _tables(spark, data_dir, "payloads")
    return C.chart_dividends(C.decode_chart(payloads))


def chart_splits(spark, data_dir):
    """Dated splits of every chart response."""
    from tickerlake.sources import chart as C
    (payloads,) = _tables(spark, data_dir, "payloads")
    return C.chart_splits(C.decode_chart(payloads))


def chart_errors(spark, data_dir):
    """Chart responses that failed, with the reason."""
    from tickerlake.sources import chart as C
    (payloads,) = _tables(spark, data_dir, "payloads")
    return C.chart_errors(C.decode_chart(payloads))


def chart_meta(spark, data_dir):
    """Exchange zone and price precision per symbol from its newest chart."""
    from tickerlake.sources import chart as C
    (payloads,) = _tables(spark, data_dir, "payloads")
    return C.chart_meta(payloads)


def round_prices(spark, data_dir):
    """Chart bar prices rounded half to even at each response's precision."""
    from tickerlake.operators.history import round_prices as _round
    from tickerlake.sources import chart as C
    (payloads,) = _tables(spark, data_dir, "payloads")
    return _round(C.chart_bars(C.decode_chart(payloads))).select(
        "payload_id", "pos", "open", "high", "low", "close", "adj_close")


def _in_range(spark, data_dir, history, period, start, end, as_of):
    """Rows of a price history within the wanted dates; all of them when none are given."""
    if period == "max" and start is None and end is None and as_of is None:
        return history
    (bar_feed,) = _tables(spark, data_dir, "bar_feed")
    return B.history_range(history, *_date_range(bar_feed, period, start, end, as_of))


def price_history(spark, data_dir, auto_adjust=True, actions=True, back_adjust=False,
                  rounding=True, period="max", start=None, end=None, as_of=None):
    """Finished price history per symbol from its newest usable chart response."""
    from tickerlake.operators.history import price_history as _history
    from tickerlake.sources.chart import newest_decodable_charts
    (payloads,) = _tables(spark, data_dir, "payloads")
    out = _history(newest_decodable_charts(payloads), auto_adjust, actions, back_adjust, rounding)
    return _in_range(spark, data_dir, out, period, start, end, as_of)


def _requested_charts(spark, data_dir) -> tuple[DataFrame, DataFrame]:
    """Responses for the symbols on any watch list, under the symbol as requested, and those symbols."""
    watchlists, payloads = _tables(spark, data_dir, "watchlists", "payloads")
    requested = U.requested_symbols(watchlists)
    return payloads.withColumn("symbol", F.upper(F.trim("symbol"))).join(requested, "symbol", "left_semi"), requested


def download_failures(spark, data_dir, interval="1d"):
    """Symbols on a watch list for which ``bulk_download`` has no bars, each with the reason."""
    from tickerlake.sources import chart as C
    charts, requested = _requested_charts(spark, data_dir)
    return C.download_failures(C.decode_chart(charts), requested, interval)


def bulk_download(spark, data_dir, interval="1d", period="max", start=None, end=None, as_of=None,
                  auto_adjust=False, back_adjust=False, rounding=False, actions=False):
    """Price history of every symbol on a watch list, raw unless adjustments are asked for.

    Symbols without a chart response of the wanted interval give no rows;
    ``download_failures`` lists them.
    """
    from tickerlake.operators.history import price_history as _history
    from tickerlake.sources.chart import newest_decodable_charts
    charts, _ = _requested_charts(spark, data_dir)
    out = _history(newest_decodable_charts(charts, interval), auto_adjust, actions, back_adjust,
                   rounding)
    out = _in_range(spark, data_dir, out, period, start, end, as_of)
    return out if actions else out.drop("dividend", "split_ratio")


def normalize_dates(spark, data_dir):
    """Every distinct date text of the saved documents with the day that it means."""
    from tickerlake.operators.document_dates import normalize_dates as _normalize
    from tickerlake.operators.document_dates import written_dates
    (payloads,) = _tables(spark, data_dir, "payloads")
    return _normalize(written_dates(payloads, html_rows(of_kind(payloads, "holders_page"))))


def price_history_failures(spark, data_dir):
    """Symbols without a usable chart response, with the reason of their newest failure."""
    from tickerlake.sources import chart as C
    (payloads,) = _tables(spark, data_dir, "payloads")
    return C.chart_failures(C.decode_chart(payloads))


def bars_with_actions(spark, data_dir):
    """Each symbol's chart bars joined to its dividends and splits on the exact timestamp."""
    from tickerlake.operators.history import bars_with_actions as _bwa
    from tickerlake.sources.chart import newest_decodable_charts
    (payloads,) = _tables(spark, data_dir, "payloads")
    return _bwa(newest_decodable_charts(payloads))


def corporate_actions(spark, data_dir, which="actions"):
    """Each symbol's dividends and splits as one action history."""
    from tickerlake.operators.history import corporate_actions as _ca
    from tickerlake.sources.chart import newest_decodable_charts
    (payloads,) = _tables(spark, data_dir, "payloads")
    return _ca(newest_decodable_charts(payloads), which)


# ---------------------------------------------------------------- embedded state


def _all_modules(payloads):
    from tickerlake.sources.embedded import quote_modules, quote_pages
    return quote_modules(quote_pages(payloads))


def _newest_modules(payloads):
    from tickerlake.sources.embedded import newest_quote_pages, quote_modules
    return quote_modules(newest_quote_pages(payloads))


def embedded_store(spark, data_dir):
    """Quote-summary modules of every quote page as unwrapped JSON text."""
    from tickerlake.sources.embedded import quote_pages, store_modules
    (payloads,) = _tables(spark, data_dir, "payloads")
    return store_modules(quote_pages(payloads))


def financial_statements(spark, data_dir):
    """Income, balance-sheet and cash-flow items per period from every quote page."""
    from tickerlake.operators.statements import financial_statements as _fs
    (payloads,) = _tables(spark, data_dir, "payloads")
    return _fs(_all_modules(payloads))


def earnings_history(spark, data_dir):
    """Revenue and earnings history and quarterly results from every quote page."""
    from tickerlake.operators.statements import earnings_history as _eh
    (payloads,) = _tables(spark, data_dir, "payloads")
    return _eh(_all_modules(payloads))


def esg_scores(spark, data_dir):
    """Scalar sustainability scores of every quote page."""
    from tickerlake.operators.statements import esg_scores as _esg
    (payloads,) = _tables(spark, data_dir, "payloads")
    return _esg(_all_modules(payloads))


def earnings_calendar(spark, data_dir):
    """Upcoming earnings dates with estimates from every quote page."""
    from tickerlake.operators.statements import earnings_calendar as _ec
    (payloads,) = _tables(spark, data_dir, "payloads")
    return _ec(_all_modules(payloads))


def recommendations(spark, data_dir):
    """Analyst rating changes per symbol in time order."""
    from tickerlake.operators.statements import recommendations as _rec
    (payloads,) = _tables(spark, data_dir, "payloads")
    return _rec(_newest_modules(payloads))


def company_info(spark, data_dir):
    """Merged company profile per symbol."""
    from tickerlake.operators.statements import company_info as _ci
    from tickerlake.sources.embedded import newest_quote_pages, store_entries
    (payloads,) = _tables(spark, data_dir, "payloads")
    return _ci(store_entries(newest_quote_pages(payloads)))


def latest_statement_items(spark, data_dir):
    """EBIT and net income of each symbol's newest income statements."""
    from tickerlake.operators.statements import financial_statements as _fs
    from tickerlake.operators.statements import latest_statement_items as _lsi
    (payloads,) = _tables(spark, data_dir, "payloads")
    return _lsi(_fs(_newest_modules(payloads)))


def period_growth(spark, data_dir):
    """Latest quarterly cash per symbol and its growth."""
    from tickerlake.operators.statements import financial_statements as _fs
    from tickerlake.operators.statements import period_growth as _pg
    (payloads,) = _tables(spark, data_dir, "payloads")
    return _pg(_fs(_newest_modules(payloads)))


def title_labels(spark, data_dir):
    """Readable titles of statement item names."""
    from tickerlake.operators.statements import financial_statements as _fs
    from tickerlake.operators.statements import title_labels as _tl
    (payloads,) = _tables(spark, data_dir, "payloads")
    return _tl(_fs(_all_modules(payloads)))


def unwrap_values(spark, data_dir):
    """Every leaf of every quote page's embedded state with its unwrapped value."""
    from tickerlake.sources.embedded import quote_pages, store_leaves
    (payloads,) = _tables(spark, data_dir, "payloads")
    return store_leaves(quote_pages(payloads)).select("payload_id", "path", "value_text",
                                                      "value_num")


def website_domains(spark, data_dir, prefix="https://logo.example/"):
    """Company web host and a logo link built from it."""
    from tickerlake.functions.text import website_domain
    info = company_info(spark, data_dir)
    site = info.groupBy("symbol").agg(
        F.max(F.when(F.col("attribute") == "website", F.col("value_text"))).alias("website"))
    domain = website_domain("website")
    return site.select("symbol", domain.alias("domain")).select(
        "symbol", "domain",
        F.when(F.col("domain") == "", F.lit("")).otherwise(F.concat(F.lit(prefix), "domain"))
        .alias("logo_url"))


# ---------------------------------------------------------------- options and feeds


def option_chain(spark, data_dir):
    """Calls and puts of every options response."""
    from tickerlake.sources.options import option_chain as _oc
    (payloads,) = _tables(spark, data_dir, "payloads")
    return _oc(payloads)


def option_tables(spark, data_dir):
    """Calls and puts of every options page."""
    from tickerlake.sources.options import option_tables as _ot
    (payloads,) = _tables(spark, data_dir, "payloads")
    return _ot(html_rows(of_kind(payloads, "options_page")))


def option_expirations(spark, data_dir):
    """Each symbol's option expiry dates."""
    from tickerlake.sources.options import option_expirations as _oe
    (payloads,) = _tables(spark, data_dir, "payloads")
    return _oe(payloads)


def chain_for_expiry(spark, data_dir, as_of=None, expiration=None):
    """Contracts of a named expiry, or per symbol the earliest on or after as_of."""
    from tickerlake.operators.rankings import chain_for_expiry as _cfe
    from tickerlake.sources.options import option_chain as _oc
    payloads, bar_feed = _tables(spark, data_dir, "payloads", "bar_feed")
    if expiration is None:
        as_of = _resolve_as_of(bar_feed, as_of)
    out = _cfe(_oc(payloads), as_of, _as_date(expiration))
    return out.select("symbol", "expiration", "side", "contract_symbol", "strike", "last_price",
                      "bid", "ask", "volume", "open_interest", "implied_volatility",
                      "in_the_money")


def quote_history(spark, data_dir):
    """Daily adjusted close and volume from legacy quote responses."""
    from tickerlake.sources.feeds import quote_history as _qh
    (payloads,) = _tables(spark, data_dir, "payloads")
    return _qh(payloads)


def offset_bars(spark, data_dir):
    """Bars decoded from intraday text feeds."""
    from tickerlake.sources.feeds import offset_bars as _ob
    (payloads,) = _tables(spark, data_dir, "payloads")
    return _ob(payloads)


def symbol_directory(spark, data_dir):
    """Symbols listed in exchange directories."""
    from tickerlake.sources.feeds import symbol_directory as _sd
    (payloads,) = _tables(spark, data_dir, "payloads")
    return _sd(payloads)


def isin_lookup(spark, data_dir):
    """Each symbol's ISIN from its newest search response."""
    from tickerlake.sources.feeds import isin_lookup as _il
    (payloads,) = _tables(spark, data_dir, "payloads")
    return _il(newest_payloads(payloads, "isin_search"))


def top_movers(spark, data_dir, k=100):
    """Each day's top gainers, losers and most active symbols."""
    from tickerlake.operators.rankings import top_movers as _tm
    (bar_feed,) = _tables(spark, data_dir, "bar_feed")
    return _tm(B.daily_bars(bar_feed), k)


# ---------------------------------------------------------------- company tables


def fundamentals_snapshot(spark, data_dir, as_of=None, exclude=()):
    """One wide row of ratios per universe member."""
    from tickerlake.plans.company import fundamentals_snapshot as _fs
    listings, payloads, bar_feed = _tables(spark, data_dir, "listings", "payloads", "bar_feed")
    return _fs(listings, payloads, _resolve_as_of(bar_feed, as_of), tuple(exclude))


def company_metrics(spark, data_dir):
    """One row of valuation, statistics, cash and income metrics per listed symbol."""
    from tickerlake.plans.company import company_metrics as _cm
    listings, payloads = _tables(spark, data_dir, "listings", "payloads")
    return _cm(listings, payloads)


# ---------------------------------------------------------------- stored tables and streams


def _run_dir(spark, name: str) -> str:
    import uuid
    from tickerlake.session import state_dir
    return f"{state_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def saved_report(spark, data_dir, as_of=None, root=None):
    """The daily report written as one delimited file per universe and rule, read back.

    The files go under ``root/as_of=<day>`` (``root`` defaults to a fresh
    folder in the state directory).  A day already complete there is not
    written again, so what is returned is what the files hold.
    """
    from tickerlake.plans.sinks import read_written, write_reports
    (bar_feed,) = _tables(spark, data_dir, "bar_feed")
    as_of = _resolve_as_of(bar_feed, as_of)
    report = daily_screen(spark, data_dir, as_of)
    root = root or _run_dir(spark, "reports")
    write_reports(report, root, as_of)
    back = read_written(spark, f"{root}/as_of={as_of.isoformat()}",
                        report.drop("as_of").schema, ("universe", "rule"))
    return back.select(F.lit(as_of).alias("as_of"), *back.columns)


def saved_snapshot(spark, data_dir, as_of=None, root=None):
    """The fundamentals snapshot written per universe as delimited files, read back.

    Universes already written under ``root/as_of=<day>`` are kept as they
    are and only new ones are written.
    """
    from tickerlake.plans.sinks import read_written, write_snapshot
    (bar_feed,) = _tables(spark, data_dir, "bar_feed")
    as_of = _resolve_as_of(bar_feed, as_of)
    snap = fundamentals_snapshot(spark, data_dir, as_of)
    root = root or _run_dir(spark, "snapshots")
    write_snapshot(snap, root, as_of, ("universe",))
    back = read_written(spark, f"{root}/as_of={as_of.isoformat()}", snap.drop("as_of").schema,
                        ("universe",))
    return back.select(F.lit(as_of).alias("as_of"), *back.columns)


def merge_bar_feed(spark, data_dir):
    """The stored bars table after merging the whole feed into an empty store."""
    from tickerlake.plans.bar_store import merge_feed, read_bars
    (bar_feed,) = _tables(spark, data_dir, "bar_feed")
    store = _run_dir(spark, "bar-store")
    merge_feed(spark, store, bar_feed)
    return read_bars(spark, store)


# A file stream takes a folder or a pattern; as patterns, tables may be one file or a folder.


def incremental_ingest(spark, data_dir):
    """Chart bars decoded from the payloads table read as a stream into a fresh store."""
    from tickerlake.streaming.ingest import run_ingest
    run = _run_dir(spark, "ingest")
    return run_ingest(spark, f"{data_dir}/payloads.parque[t]", f"{run}/bars", f"{run}/checkpoint")


def stream_latest_price(spark, data_dir):
    """Per-symbol latest close kept by a stream over the bar feed."""
    from tickerlake.streaming.bars import run_latest_prices
    run = _run_dir(spark, "latest-prices")
    return run_latest_prices(spark, f"{data_dir}/bar_feed.parque[t]", f"{run}/table", f"{run}/checkpoint")


def _members(listings: DataFrame, universe: str | None) -> DataFrame:
    chosen = listings.filter(F.col("universe") == universe) if universe else listings
    return chosen.select(F.upper(F.trim("symbol")).alias("symbol")).distinct()


def price_panel(spark, data_dir, universe="narrow", field="close"):
    """Daily closes of one universe's symbols side by side, one column per symbol.

    For universes of up to a few hundred symbols: the list of symbols is read
    first and becomes the columns.  ``price_panel_blocks`` has no such limit.
    """
    bar_feed, listings = _tables(spark, data_dir, "bar_feed", "listings")
    symbols = [r.symbol for r in _members(listings, universe).orderBy("symbol").collect()]
    return B.price_panel(B.daily_bars(bar_feed, by_symbol=False), symbols, field)


def price_panel_blocks(spark, data_dir, universe=None, field="close"):
    """Daily closes of all listed symbols on the union of their timestamps, in blocks of symbols.

    Each row holds the prices of one block at one timestamp beside the
    block's symbols, in the same order.
    """
    bar_feed, listings = _tables(spark, data_dir, "bar_feed", "listings")
    dictionary = B.panel_dictionary(_members(listings, universe))
    symbols = dictionary.groupBy("block").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("place", "symbol"))), lambda s: s["symbol"]).alias("symbols"))
    blocks = B.panel_blocks(B.daily_bars(bar_feed, by_symbol=False), dictionary, field)
    return blocks.join(symbols, "block").select("ts", "block", "symbols", F.slice("prices", 1, F.size("symbols")).alias("prices"))


# ---------------------------------------------------------------- analysis across sources


def screen_performance(spark, data_dir, horizons=(5, 20)):
    """Returns after every historical hit of the five screen rules, beside those after any bar."""
    from tickerlake.operators import returns as R
    (bar_feed,) = _tables(spark, data_dir, "bar_feed")
    return R.screen_performance(R.priced_daily_bars(bar_feed), horizons)


def risk_report(spark, data_dir):
    """Volatility, market beta and deepest fall of every symbol over its daily history."""
    from tickerlake.operators import returns as R
    (bar_feed,) = _tables(spark, data_dir, "bar_feed")
    return R.risk_report(R.priced_daily_bars(bar_feed))


def price_reconciliation(spark, data_dir):
    """Closing prices of the bar feed, chart responses and legacy quotes, day by day."""
    from tickerlake.operators.reconciliation import price_reconciliation as _pr
    return _pr(*_tables(spark, data_dir, "bar_feed", "listings", "payloads"))


def instrument_master(spark, data_dir):
    """Names, classification, ISIN, zone and price span of every symbol known to any source."""
    from tickerlake.operators.reconciliation import instrument_master as _im
    return _im(*_tables(spark, data_dir, "listings", "payloads", "bar_feed"))


def sector_ranking(spark, data_dir):
    """Rank of each company within its sector on every company metric."""
    from tickerlake.plans.company import sector_ranking as _sr
    return _sr(company_metrics(spark, data_dir))


def session_days(spark, data_dir):
    """Daily bars made from intraday bars of the regular session, by the exchange's own date."""
    from tickerlake.plans.bar_store import STORED_ORDER, validate_bars
    bar_feed, listings, sessions = _tables(spark, data_dir, "bar_feed", "listings", "session_hours")
    good, _ = validate_bars(bar_feed.filter(F.col("interval").isin("1m", "15m")))
    bars = B.latest_revision(good, by=STORED_ORDER)
    return B.session_days(B.in_session(bars, U.symbol_zones(listings), sessions))


def option_sentiment(spark, data_dir):
    """Put/call ratios and the price at which all options pay least, per symbol and expiry."""
    from tickerlake.operators.company_analysis import option_sentiment as _os
    from tickerlake.sources.options import dated_option_chain
    (payloads,) = _tables(spark, data_dir, "payloads")
    return _os(dated_option_chain(payloads))


def fund_portfolios(spark, data_dir):
    """What each fund or institution owns across all companies, with each holding's weight."""
    from tickerlake.operators.company_analysis import fund_portfolios as _fp
    (payloads,) = _tables(spark, data_dir, "payloads")
    return _fp(P.holder_tables(html_rows(newest_payloads(payloads, "holders_page"))))


def trailing_financials(spark, data_dir):
    """Trailing-year revenue, profit and free cash flow of each company, with three ratios."""
    from tickerlake.operators.company_analysis import trailing_financials as _tf
    from tickerlake.operators.statements import financial_statements as _fs
    (payloads,) = _tables(spark, data_dir, "payloads")
    return _tf(_fs(_newest_modules(payloads)))


def rating_outcomes(spark, data_dir, horizons=(5, 20)):
    """Returns after each firm's rating changes, also less what all symbols returned meanwhile."""
    from tickerlake.operators import returns as R
    (bar_feed,) = _tables(spark, data_dir, "bar_feed")
    return R.rating_outcomes(recommendations(spark, data_dir), R.priced_daily_bars(bar_feed), horizons)


def watchlist_performance(spark, data_dir):
    """Mean return of every watch list's symbols since it was made, beside that of all symbols."""
    from tickerlake.operators.returns import priced_daily_bars
    from tickerlake.operators.watchlists import watchlist_performance as _wp
    watchlists, bar_feed = _tables(spark, data_dir, "watchlists", "bar_feed")
    return _wp(watchlists, priced_daily_bars(bar_feed))


def watchlist_correlations(spark, data_dir):
    """Correlation of daily returns for every pair of symbols that shares a watch list."""
    from tickerlake.operators.returns import daily_returns, priced_daily_bars
    from tickerlake.operators.watchlists import watchlist_correlations as _wc
    watchlists, bar_feed = _tables(spark, data_dir, "watchlists", "bar_feed")
    return _wc(watchlists, daily_returns(priced_daily_bars(bar_feed)))


def bar_store_history(spark, data_dir):
    """Every state the stored bars have had when the feed is merged once per arrival date."""
    from tickerlake.plans.bar_store import bar_history
    (bar_feed,) = _tables(spark, data_dir, "bar_feed")
    return bar_history(bar_feed)
