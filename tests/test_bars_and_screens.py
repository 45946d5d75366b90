"""Bar operators and screens on small hand-built series, plus properties on the test tables."""

import datetime as dt
import itertools
import math
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from tickerlake.operators import bars as B
from tickerlake.operators import screens as S

from .compare import spark_rows

FEED = ("symbol string, interval string, ts timestamp, open double, high double, low double, "
        "close double, adj_close double, volume long, fetched_at timestamp, source string")
DAY0 = dt.datetime(2024, 1, 1, 14, 30)


def daily(spark, closes, volumes=None, symbol="A"):
    volumes = volumes or [100] * len(closes)
    rows = [(symbol, "1d", DAY0 + dt.timedelta(days=i), *[float(c)] * 5, v,
             DAY0 + dt.timedelta(days=i, hours=3), "feed")
            for i, (c, v) in enumerate(zip(closes, volumes))]
    return spark.createDataFrame(rows, FEED)


def hits(spark, closes, volumes=None, **kw):
    feats = S.screen_features(B.screen_bars(daily(spark, closes, volumes)), n=kw.pop("n", 100))
    return {r.rule for r in S.latest_hits(feats).collect()}


def test_cross_above(spark):
    assert "cross_above" in hits(spark, [10, 10, 7, 12], n=3)
    assert "cross_above" not in hits(spark, [10, 10, 10, 12], n=3)


def test_near_rising_and_falling_exclusive(spark):
    rising = hits(spark, [100, 100, 100, 101], n=3)
    flat = hits(spark, [100, 100, 100, 100], n=3)
    assert "near_rising" in rising and "near_falling" not in rising
    assert "near_falling" in flat and "near_rising" not in flat


def test_volume_spike(spark):
    base = [10, 20, 30, 40, 50, 60]
    assert "volume_spike" in hits(spark, [1.0] * 7, base + [106])
    assert "volume_spike" not in hits(spark, [1.0] * 7, base + [105])


def test_volume_dry(spark):
    assert "volume_dry" in hits(spark, [1.0] * 21, [30] * 20 + [9])
    assert "volume_dry" not in hits(spark, [1.0] * 21, [30] * 20 + [10])


def test_single_bar_matches_nothing(spark):
    assert hits(spark, [5.0], [1]) == set()


def test_auto_and_back_adjust(spark):
    df = spark.createDataFrame([("A", 10.0, 12.0, 8.0, 10.0, 5.0, 1)],
                               "symbol string, open double, high double, low double, "
                               "close double, adj_close double, volume long")
    a = B.auto_adjust(df).first()
    b = B.back_adjust(df).first()
    assert (a.open, a.high, a.low, a.close) == (5.0, 6.0, 4.0, 5.0)
    assert (b.open, b.high, b.low, b.close) == (5.0, 6.0, 4.0, 10.0)
    zero = B.auto_adjust(df.withColumn("adj_close", F.lit(0.0))).first()
    assert zero.open is None and zero.close is None


def test_clean_bars(spark):
    rows = [("A", "1d", DAY0, 1.0, 1.0, 1.0, 1.0, 1.0, None, DAY0, "s"),
            ("A", "1d", DAY0, None, 1.0, 1.0, 1.0, 1.0, 5, DAY0, "s"),
            ("A", "1d", DAY0, 1.0, 1.0, 1.0, float("nan"), 1.0, 5, DAY0, "s"),
            ("A", "1d", DAY0, 1.0, 1.0, 1.0, 1.0, float("nan"), 3_000_000_000, DAY0, "s")]
    out = B.clean_bars(spark.createDataFrame(rows, FEED)).collect()
    assert sorted(r.volume for r in out) == [0, 3_000_000_000]
    assert [r.adj_close for r in out if r.volume > 0] == [None]


def test_resample_conserves_volume_and_takes_first_valid_open(spark):
    t = dt.datetime(2024, 1, 2, 9, 30)
    rows = [("A", "15m", t, None, 11.0, 9.0, 10.0, 10.0, 5, t, "s"),
            ("A", "15m", t + dt.timedelta(minutes=15), 10.0, 13.0, 8.0, None, None, 7, t, "s")]
    r = B.resample_bars(spark.createDataFrame(rows, FEED), 30).first()
    assert (r.bucket_start, r.open, r.high, r.low, r.close, r.volume) == \
        (t, 10.0, 13.0, 8.0, 10.0, 12)


def test_dedupe_is_idempotent(spark, odd):
    feed = spark.read.parquet(f"{odd}/bar_feed.parquet")
    once = B.latest_revision(feed)
    twice = B.latest_revision(once)
    assert spark_rows(once) == spark_rows(twice)


def test_results_do_not_depend_on_partitioning(spark, sf001):
    feed = spark.read.parquet(f"{sf001}/bar_feed.parquet")
    a = S.backtest_counts(S.screen_features(B.screen_bars(feed)))
    b = S.backtest_counts(S.screen_features(B.screen_bars(feed.repartition(13, "ts"))))
    assert sorted(a.collect()) == sorted(b.collect())


def test_later_bars_never_change_earlier_signals(spark, sf001):
    feed = spark.read.parquet(f"{sf001}/bar_feed.parquet")
    cut = dt.date(2026, 6, 30)
    full = S.backtest_counts(S.screen_features(B.screen_bars(feed)))
    early = S.backtest_counts(S.screen_features(B.screen_bars(feed, cut)))
    keep = F.col("trade_date") <= F.lit(cut)
    assert sorted(full.filter(keep).collect()) == sorted(early.collect())


@pytest.mark.parametrize("unit", ["1wk", "1mo", "3mo"])
def test_calendar_bars_conserve_volume(spark, sf001, unit):
    feed = spark.read.parquet(f"{sf001}/bar_feed.parquet")
    listings = spark.read.parquet(f"{sf001}/listings.parquet")
    from tickerlake.operators.universe import symbol_zones
    days = B.daily_bars(feed, by_symbol=False)
    out = B.calendar_bars(days, symbol_zones(listings), unit)
    total = days.agg(F.sum(F.coalesce("volume", F.lit(0)))).first()[0]
    assert out.agg(F.sum("volume")).first()[0] == total
    assert out.agg(F.sum("n_days")).first()[0] == days.count()


def frame_means(values, lo, hi):
    """Means over a moving frame in exact fractions."""
    out = []
    for i in range(len(values)):
        frame = [Fraction(v) for v in values[max(0, i + lo):max(0, i + hi + 1)]
                 if v is not None and math.isfinite(v)]
        out.append(float(sum(frame) / len(frame)) if frame else None)
    return out


def same_means(got, want):
    return all(a is b is None or a == pytest.approx(b, rel=1e-15, abs=0) for a, b in zip(got, want, strict=True))


FRAMES = {"m0": (-99, 0), "m1": (-100, -1), "m2": (-4, -2), "m3": (0, 0), "m4": (-1, -1)}


def test_trailing_means_equal_exact_fractions(spark, odd):
    from tickerlake.operators.windows import with_trailing_means
    bars = B.daily_bars(spark.read.parquet(f"{odd}/bar_feed.parquet")).select("symbol", "ts", "adj_close")
    for _, rows in itertools.groupby(sorted(with_trailing_means(bars, "adj_close", FRAMES).collect()),
                                     lambda r: r.symbol):
        rows = list(rows)
        for name, (lo, hi) in FRAMES.items():
            want = frame_means([r.adj_close for r in rows], lo, hi)
            assert same_means([r[name] for r in rows], want), name


@pytest.mark.parametrize("prices", [
    [2e15, 4e15, 10.0], [1e-7, 3e-7, 1.0, 1e300, 1e-300, 5e-324, 7.0], [0.1] * 30 + [1e16, 0.1, 0.3],
    [-2.5, 1e-9, -1e-9, 1e12, 2.0**40, None, float("nan"), float("inf"), 3.0]])
def test_means_of_prices_of_any_size(spark, prices):
    """Every finite price counts, whatever else is in its frame."""
    from tickerlake.operators.windows import with_trailing_means
    rows = [("A", dt.datetime(2025, 1, 1) + dt.timedelta(k), p) for k, p in enumerate(prices)]
    bars = spark.createDataFrame(rows, "symbol string, ts timestamp, adj_close double").repartition(3)
    frames = {"m1": (-1, 0), "m2": (-4, -1)}
    got = sorted(with_trailing_means(bars, "adj_close", frames).collect(), key=lambda r: r.ts)
    for name, (lo, hi) in frames.items():
        assert same_means([r[name] for r in got], frame_means(prices, lo, hi)), name


@pytest.mark.parametrize("price", [0.1, 1.2345e-7, 1 / 3, 1234.56, 2.3e15, 1e300])
def test_a_flat_series_has_a_flat_mean(spark, price):
    rows = [("A", dt.datetime(2025, 1, 1) + dt.timedelta(k), price, 5) for k in range(130)]
    bars = spark.createDataFrame(rows, "symbol string, ts timestamp, adj_close double, volume long")
    features = S.screen_features(bars)
    assert [r.ma for r in features.collect()] == pytest.approx([price] * 130, rel=1e-15)
    assert S.screen(features, "near_falling").count() == 1


def test_latest_features_equal_full_history_features(spark, odd):
    feed = spark.read.parquet(f"{odd}/bar_feed.parquet")
    bars = B.screen_bars(feed)
    full = S.screen_features(bars).filter("is_last")
    fast = S.latest_features(bars)
    cols = full.columns
    assert fast.columns == cols
    assert sorted(map(tuple, fast.collect()), key=str) == sorted(map(tuple, full.collect()), key=str)
    short = S.latest_features(bars, n=3, spike_k=2, dry_k=4)
    want = S.screen_features(bars, n=3, spike_k=2, dry_k=4).filter("is_last")
    assert sorted(map(tuple, short.collect()), key=str) == sorted(map(tuple, want.collect()), key=str)
