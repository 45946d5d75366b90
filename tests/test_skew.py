"""A made-up feed in which one symbol holds a third of all rows; results match brute force."""

import datetime as dt
import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tickerlake.operators import bars as B

FEED = ("symbol string, interval string, ts timestamp, open double, high double, low double, "
        "close double, adj_close double, volume long, fetched_at timestamp, source string")


@pytest.fixture(scope="module")
def skewed(spark):
    rnd = random.Random(3)
    t0 = dt.datetime(2026, 3, 2, 14, 30)
    rows = []
    for sym, n in (("HOT", 3000), ("A", 1500), ("B", 1500), ("C", 3000)):
        for i in range(n):
            ts = t0 + dt.timedelta(minutes=i if sym == "HOT" else 15 * (i % 600))
            p = round(50 + rnd.random(), 2)
            vol = None if rnd.random() < 0.05 else rnd.randint(0, 1000)
            fetched = ts + dt.timedelta(seconds=rnd.randint(1, 90000))
            rows.append((sym, "1m" if sym == "HOT" else "15m", ts, p, p + 1, p - 1,
                         None if rnd.random() < 0.03 else p, p, vol, fetched,
                         rnd.choice(["feed-a", "feed-b"])))
    return spark.createDataFrame(rows, FEED).repartition(7)


def test_latest_price_under_skew(spark, skewed):
    pdf = skewed.toPandas()
    pdf = pdf[pdf.close.notna()]
    want = (pdf.sort_values(["ts", "fetched_at", "source", "close"])
            .groupby("symbol").tail(1).set_index("symbol")["close"].to_dict())
    got = {r.symbol: r.close for r in B.latest_price(skewed).collect()}
    assert got == want


def test_resample_under_skew_conserves_volume(spark, skewed):
    for interval in ("1m", "15m"):
        part = skewed.filter(F.col("interval") == interval)
        dedup = B.latest_revision(part)
        out = B.resample_bars(part, 30)
        want = dedup.groupBy("symbol").agg(F.sum(F.coalesce("volume", F.lit(0))).alias("v"))
        got = out.groupBy("symbol").agg(F.sum("volume").alias("v"))
        assert sorted(got.collect()) == sorted(want.collect())


def test_coverage_under_skew(spark, skewed):
    pdf = skewed.toPandas()
    got = {(r.symbol, r.interval): (r.n_rows, r.n_bars, r.n_null_volume)
           for r in B.bar_coverage(skewed).collect()}
    g = pdf.groupby(["symbol", "interval"])
    want = {k: (len(v), v.ts.nunique(), int(v.volume.isna().sum())) for k, v in g}
    assert got == want
    assert pd.notna(list(got.values())[0][0])
