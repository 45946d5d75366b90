"""Transforms over bar tables: revisions, cleaning, adjustment, ranges, sessions,
rollups, realignment and data-quality summaries.

Bars arrive as a feed in which a (symbol, interval, ts) key can repeat, as an
exact copy or as a later revision.  Every operator that reads the feed first
keeps one revision per key with :func:`latest_revision`, an aggregation with
map-side combine rather than a sort of the whole feed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerlake.functions.dates import local_time, weekdays_before
from tickerlake.functions.numbers import is_missing, nan_to_null

PRICE_COLUMNS = ("open", "high", "low", "close")
BAR_KEY = ("symbol", "interval", "ts")
# Revision order: newest fetch, then greatest source, then greatest prices (NULL lowest).
REVISION_ORDER = ("fetched_at", "source", "close", "open", "high", "low", "adj_close", "volume")


def latest_revision(bars: DataFrame, keys=BAR_KEY, by=REVISION_ORDER) -> DataFrame:
    """One row per key: the greatest by the columns `by`, the newest fetch first.

    Applying it twice gives the same result.
    """
    keys = list(keys)
    order = [c for c in by if c in bars.columns and c not in keys]
    rest = [c for c in bars.columns if c not in keys and c not in order]
    packed = F.max(F.struct(*[F.col(c) for c in order + rest])).alias("_rev")
    out = bars.groupBy(*keys).agg(packed)
    return out.select(*[F.col(c) if c in keys else F.col(f"_rev.{c}").alias(c)
                        for c in bars.columns])


def utc_midnight(day: dt.date) -> F.Column:
    """Start of a UTC day as a timestamp literal, whatever the zone of the driver's machine."""
    return F.lit(dt.datetime.combine(day, dt.time(), dt.timezone.utc))


def day_after(as_of: dt.date) -> F.Column:
    """UTC midnight after ``as_of``, as a timestamp literal (pushed into the scan)."""
    return utc_midnight(as_of + dt.timedelta(days=1))


def daily_bars(bar_feed: DataFrame, as_of: dt.date | None = None,
               by_symbol: bool = True) -> DataFrame:
    """Daily bars up to ``as_of``: one revision per (symbol, ts), without ``interval``.

    With ``by_symbol`` the rows are hash-partitioned on symbol before the
    revision pick, so the pick and any later per-symbol window share one
    shuffle.  One symbol's daily history is bounded by its trading days.
    """
    df = bar_feed.filter(F.col("interval") == "1d")
    if as_of is not None:
        df = df.filter(F.col("ts") < day_after(as_of))
    df = df.drop("interval")
    if by_symbol:
        df = df.repartition("symbol")
    return latest_revision(df, ("symbol", "ts"))


def screen_bars(bar_feed: DataFrame, as_of: dt.date | None = None) -> DataFrame:
    """Daily bars ready for screening: no missing adjusted close, NULL volume as 0."""
    return (daily_bars(bar_feed, as_of)
            .filter(~is_missing("adj_close"))
            .withColumn("volume", F.coalesce(F.col("volume"), F.lit(0)).cast("long")))


def clean_bars(bars: DataFrame) -> DataFrame:
    """Drop bars with a NULL or NaN price; NULL volume becomes 0; NaN adj_close NULL."""
    cond = None
    for c in PRICE_COLUMNS:
        m = is_missing(c)
        cond = m if cond is None else cond | m
    return (bars.filter(~cond)
            .withColumn("volume", F.coalesce(F.col("volume"), F.lit(0)).cast("long"))
            .withColumn("adj_close", nan_to_null("adj_close")))


def _usable(c: str) -> F.Column:
    return ~is_missing(c) & (F.col(c) != 0)


def auto_adjust(bars: DataFrame) -> DataFrame:
    """Divide open, high and low by r = close / adj_close; close becomes adj_close.

    When close or adj_close is NULL, NaN or 0 the adjusted prices are NULL.
    """
    ok = _usable("close") & _usable("adj_close")
    r = F.col("close") / F.col("adj_close")
    out = bars
    for c in ("open", "high", "low"):
        out = out.withColumn(c, F.when(ok, F.col(c) / r))
    return out.withColumn("close", F.when(ok, F.col("adj_close")))


def back_adjust(bars: DataFrame) -> DataFrame:
    """Multiply open, high and low by f = adj_close / close; close stays raw.

    The raw close may then lie outside the adjusted low and high.
    """
    ok = _usable("close") & _usable("adj_close")
    f = F.col("adj_close") / F.col("close")
    out = bars
    for c in ("open", "high", "low"):
        out = out.withColumn(c, F.when(ok, F.col(c) * f))
    return out


PERIODS = ("1d", "5d", "1mo", "3mo", "6mo", "1y", "2y", "5y", "10y", "ytd", "max")


def _minus_months(d: dt.date, months: int) -> dt.date:
    y, m = divmod(d.year * 12 + (d.month - 1) - months, 12)
    m += 1
    last = (dt.date(y + (m // 12), m % 12 + 1, 1) - dt.timedelta(days=1)).day
    return dt.date(y, m, min(d.day, last))


def period_bounds(period: str = "1mo", start: dt.date | None = None,
                  end: dt.date | None = None,
                  as_of: dt.date | None = None) -> tuple[dt.date | None, dt.date]:
    """Half-open [lo, hi) date range of a history request.

    ``hi`` is ``end``, else the day after ``as_of``.  A ``start`` overrides the
    period; otherwise ``lo`` counts back from ``hi``.
    """
    if end is None:
        if as_of is None:
            raise ValueError("give end or as_of")
        hi = as_of + dt.timedelta(days=1)
    else:
        hi = end
    if start is not None:
        return start, hi
    if period not in PERIODS:
        raise ValueError(f"unknown period {period!r}")
    if period == "max":
        return None, hi
    if period == "ytd":
        if as_of is None:
            raise ValueError("ytd needs as_of")
        return dt.date(as_of.year, 1, 1), hi
    if period.endswith("mo"):
        return _minus_months(hi, int(period[:-2])), hi
    if period.endswith("y"):
        return _minus_months(hi, 12 * int(period[:-1])), hi
    return hi - dt.timedelta(days=int(period[:-1])), hi


def history_range(bars: DataFrame, lo: dt.date | None, hi: dt.date) -> DataFrame:
    """Bars whose UTC date of ts lies in [lo, hi)."""
    out = bars.filter(F.col("ts") < utc_midnight(hi))
    if lo is not None:
        out = out.filter(F.col("ts") >= utc_midnight(lo))
    return out


def in_session(intraday: DataFrame, zones: DataFrame, session_hours: DataFrame,
               prepost: bool = False) -> DataFrame:
    """Intraday bars inside their exchange's regular session (any with prepost), with zone and session.

    ``zones`` has one row per symbol (symbol, zone).  ``session_hours`` is a
    small fixed table of sessions per zone and is broadcast.  Bars of symbols
    without a zone or session are dropped.
    """
    sessions = session_hours.dropDuplicates(["exchange_tz", "session"])
    if not prepost:
        sessions = sessions.filter(F.col("session") == "regular")
    bars = intraday.join(zones, "symbol").withColumn(
        "_minute", F.hour(F.from_utc_timestamp("ts", F.col("zone"))) * 60
        + F.minute(F.from_utc_timestamp("ts", F.col("zone"))))
    s = F.broadcast(sessions.select("exchange_tz", "session", "start_minute", "end_minute"))
    joined = bars.join(s, (bars.zone == s.exchange_tz) & (bars._minute >= s.start_minute)
                       & (bars._minute < s.end_minute))
    return joined.drop("exchange_tz", "_minute", "start_minute", "end_minute")


def regular_session(intraday: DataFrame, zones: DataFrame, session_hours: DataFrame,
                    prepost: bool = False) -> DataFrame:
    """Keep intraday bars inside their exchange's regular session (any session with prepost)."""
    return in_session(intraday, zones, session_hours, prepost).select(
        "symbol", "interval", "ts", "session", "open", "high", "low", "close", "volume")


def session_days(bars: DataFrame) -> DataFrame:
    """Daily bars from the intraday bars of :func:`in_session`, by the exchange's own date.

    Intervals are never mixed.  ``vwap`` is NULL where nothing was traded.
    """
    day = F.to_date(F.from_utc_timestamp("ts", F.col("zone"))).alias("trade_date")
    traded = F.sum("volume")
    return bars.groupBy("symbol", "interval", day).agg(
        F.min_by("open", "ts").alias("open"), F.max("high").alias("high"), F.min("low").alias("low"),
        F.max_by("close", "ts").alias("close"), F.max_by("adj_close", "ts").alias("adj_close"),
        traded.alias("volume"), F.try_divide(F.sum(F.col("close") * F.col("volume")), traded).alias("vwap"),
        F.count(F.lit(1)).alias("n_bars"))


def _rollup_aggs(count_name: str | None = None) -> list:
    """First valid open, max high, min low, last valid close and adj_close, summed volume."""
    def first_valid(c):
        return F.min_by(F.col(c), F.when(~is_missing(c), F.col("ts")))

    def last_valid(c):
        return F.max_by(F.col(c), F.when(~is_missing(c), F.col("ts")))

    aggs = [first_valid("open").alias("open"),
            F.max(nan_to_null("high")).alias("high"),
            F.min(nan_to_null("low")).alias("low"),
            last_valid("close").alias("close"),
            last_valid("adj_close").alias("adj_close"),
            F.coalesce(F.sum("volume"), F.lit(0)).cast("long").alias("volume")]
    if count_name:
        aggs.append(F.count(F.lit(1)).alias(count_name))
    return aggs


def bucket_start(ts, width_minutes: int) -> F.Column:
    """Start of the [start, start + width) bucket holding ts, aligned to UTC midnight."""
    secs = F.unix_seconds(F.col(ts) if isinstance(ts, str) else ts)
    day = F.floor(secs / 86400) * 86400
    w = width_minutes * 60
    return F.timestamp_seconds(day + F.floor((secs - day) / w) * w)


def resample_bars(bars: DataFrame, width_minutes: int = 30) -> DataFrame:
    """Roll intraday bars of one interval into wider left-closed, left-labelled bars.

    One revision per (symbol, ts) is kept first.  Rows are clustered on
    (symbol, bucket) once, so the revision pick and the rollup share a
    shuffle, and a busy symbol spreads over many buckets.
    """
    df = (bars.withColumn("bucket_start", bucket_start("ts", width_minutes))
          .repartition("symbol", "bucket_start"))
    df = latest_revision(df.drop("interval"), ("symbol", "bucket_start", "ts"))
    return (df.groupBy("symbol", "bucket_start").agg(*_rollup_aggs())
            .select("symbol", "bucket_start", "open", "high", "low", "close", "adj_close",
                    "volume"))


CALENDAR_UNITS = {"1wk": "week", "1mo": "month", "3mo": "quarter"}


def calendar_bars(daily: DataFrame, zones: DataFrame, unit: str = "1wk") -> DataFrame:
    """Roll daily bars into weekly (Monday), monthly or quarterly bars per symbol.

    The trading date is the local date of ts in the symbol's zone (UTC when
    the symbol has none).
    """
    if unit not in CALENDAR_UNITS:
        raise ValueError(f"unit must be one of {sorted(CALENDAR_UNITS)}")
    df = daily.join(zones, "symbol", "left")
    zone = F.coalesce(F.col("zone"), F.lit("UTC"))
    trade_date = F.to_date(local_time("ts", zone))
    df = df.withColumn("period_start",
                       F.to_date(F.date_trunc(CALENDAR_UNITS[unit], trade_date)))
    return (df.groupBy("symbol", "period_start").agg(*_rollup_aggs("n_days"))
            .select("symbol", "period_start", "open", "high", "low", "close", "adj_close",
                    "volume", "n_days"))


BAR_VALUES = ("open", "high", "low", "close", "adj_close", "volume")


def packed_series(daily: DataFrame) -> DataFrame:
    """One row per symbol with all its bars in one array, whose size its trading days bound."""
    return daily.groupBy("symbol").agg(F.collect_list(F.struct("ts", *BAR_VALUES)).alias("bars"))


def reference_timestamps(packed: DataFrame) -> DataFrame:
    """One row holding the timestamps of the symbol with the most bars (ties: lowest symbol)."""
    longest = F.min(F.struct((-F.size("bars")).alias("n"), "symbol", F.col("bars.ts").alias("ref_ts")))
    return packed.agg(longest.alias("r")).select("r.ref_ts")


def realign_bars(daily: DataFrame) -> DataFrame:
    """Reindex every symbol onto the reference symbol's timestamps; gaps are NULL.

    The output is by definition every symbol times every reference
    timestamp.  Each symbol's packed bars and the reference timestamps (one
    bounded array, found in a subquery) are unpacked together and meet in a
    grouping on (symbol, ts).  With ``daily`` hashed on symbol, as
    :func:`daily_bars` gives it, all of this and the subquery share its one
    shuffle, so the feed is read once.
    """
    packed = packed_series(daily)
    bar_type = packed.schema["bars"].dataType.elementType.simpleString()
    slots = reference_timestamps(packed).select(F.transform("ref_ts", lambda ts: F.struct(
        ts.alias("ts"), F.lit(None).cast(bar_type).alias("bar")))).scalar()
    bars = F.transform("bars", lambda b: F.struct(b["ts"].alias("ts"), b.alias("bar")))
    rows = packed.select("symbol", F.explode(F.concat(slots, bars)).alias("x")).groupBy("symbol", "x.ts").agg(
        F.max(F.col("x.bar").isNull()).alias("wanted"), F.max("x.bar").alias("bar"))
    return rows.filter("wanted").select("symbol", "ts", *[F.col(f"bar.{c}").alias(c) for c in BAR_VALUES])


def latest_price(bars: DataFrame) -> DataFrame:
    """Raw close of each symbol's latest bar with a usable close, any interval.

    Ties on ts go to the greatest fetched_at, then source, then close.  The
    aggregation combines map-side, so a symbol with a third of all rows still
    sends one row per task to the shuffle.
    """
    best = (bars.filter(~is_missing("close"))
            .groupBy("symbol")
            .agg(F.max(F.struct("ts", "fetched_at", "source", "close")).alias("b")))
    return best.select("symbol", F.col("b.ts").alias("ts"), F.col("b.close").alias("close"))


def bar_coverage(bar_feed: DataFrame) -> DataFrame:
    """Data-quality summary per (symbol, interval).

    Span, rows, distinct bars, repeats, late rows (fetched more than a day
    after ts), rows with a missing price, NULL volumes, and for daily bars the
    weekdays between first and last bar date that have no bar.
    """
    bad = None
    for c in PRICE_COLUMNS:
        m = is_missing(c)
        bad = m if bad is None else bad | m
    d = F.to_date("ts")
    # First collapse to one row per (symbol, interval, ts) so a busy symbol
    # is spread by ts before the per-symbol summary.
    per_ts = bar_feed.groupBy("symbol", "interval", "ts").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.when(F.col("fetched_at") > F.col("ts") + F.expr("INTERVAL 1 DAY"), 1)
              .otherwise(0)).alias("late"),
        F.sum(F.when(bad, 1).otherwise(0)).alias("bad"),
        F.sum(F.when(F.col("volume").isNull(), 1).otherwise(0)).alias("null_vol"))
    weekday = F.when((F.col("interval") == "1d") & (F.weekday(d) < 5), d)
    out = per_ts.groupBy("symbol", "interval").agg(
        F.count_distinct(weekday).alias("bar_weekdays"),
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
        F.sum("rows").alias("n_rows"), F.count(F.lit(1)).alias("n_bars"),
        F.sum("late").alias("n_late"), F.sum("bad").alias("n_bad_price"),
        F.sum("null_vol").alias("n_null_volume"))
    span = (weekdays_before(F.date_add(F.to_date("last_ts"), 1))
            - weekdays_before(F.to_date("first_ts")))
    return out.select(
        "symbol", "interval", "first_ts", "last_ts", "n_rows", "n_bars",
        (F.col("n_rows") - F.col("n_bars")).alias("n_repeated"),
        F.col("n_late").cast("long").alias("n_late"),
        F.col("n_bad_price").cast("long").alias("n_bad_price"),
        F.col("n_null_volume").cast("long").alias("n_null_volume"),
        F.when(F.col("interval") == "1d",
               (span - F.col("bar_weekdays")).cast("long"))
        .alias("missing_weekdays"))


def exchange_time(bars: DataFrame, zones: DataFrame) -> DataFrame:
    """Each bar's time in its exchange zone (UTC when unlisted).

    Intraday bars (intervals ending in m or h) get the local wall time; every
    bar gets the local date.
    """
    df = bars.join(zones, "symbol", "left").withColumn(
        "zone", F.coalesce(F.col("zone"), F.lit("UTC")))
    lt = local_time("ts", "zone")
    intraday = F.col("interval").rlike("[mh]$")
    return df.select("symbol", "interval", "ts", "fetched_at", "zone",
                     F.when(intraday, lt).alias("local_time"),
                     F.to_date(lt).alias("local_date"))


def price_panel(daily: DataFrame, symbols: list[str], field: str = "close",
                group_by: str = "field") -> DataFrame:
    """Symbols side by side on the union of their timestamps.

    The panel's width grows with the symbol count, so the caller names the
    symbols; pivoting on an explicit list also spares Spark a pass to find
    the distinct values.  ``group_by='symbol'`` gives one column per symbol
    named ``<symbol>_<field>`` for several fields (``field`` may be a comma
    list); ``group_by='field'`` orders them field first as ``<field>_<symbol>``.
    With one field there is one column per symbol.
    """
    fields = [f.strip() for f in field.split(",")]
    df = daily.filter(F.col("symbol").isin(*symbols))
    aggs = [F.first(F.col(f), ignorenulls=True).alias(f) for f in fields]
    wide = df.groupBy("ts").pivot("symbol", list(symbols)).agg(*aggs)
    if len(fields) > 1 and group_by == "field":
        # Columns grouped by field first: <field>_<symbol>.
        return wide.select("ts", *[F.col(f"`{s}_{f}`").alias(f"{f}_{s}") for f in fields for s in symbols])
    return wide


BLOCK_WIDTH = 128


def panel_dictionary(symbols: DataFrame, width: int = BLOCK_WIDTH) -> DataFrame:
    """Each distinct symbol with its block and its place within it, in order of the symbols.

    Numbering them takes one task, which sees one short row per symbol.
    """
    n = F.row_number().over(Window.orderBy("symbol")) - 1
    return symbols.select("symbol").distinct().select(
        "symbol", F.floor(n / width).cast("int").alias("block"), (n % width).alias("place"))


def panel_blocks(daily: DataFrame, dictionary: DataFrame, field: str = "close",
                 width: int = BLOCK_WIDTH) -> DataFrame:
    """Symbols side by side on the union of their timestamps, in blocks of ``width`` symbols.

    One row per timestamp and block that has a bar: ``prices`` holds one value
    per place of the dictionary, NULL where the symbol has no bar.  The plan is
    as wide as a block however many symbols there are, and a correlation of two
    symbols reads two blocks.
    """
    placed = daily.select("symbol", "ts", field).join(dictionary, "symbol")
    names = [str(k) for k in range(width)]
    wide = (placed.groupBy("ts", "block").pivot("place", list(range(width)))
            .agg(F.first(field, ignorenulls=True)))
    return wide.select("ts", "block", F.array(*names).alias("prices"))
