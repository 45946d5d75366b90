"""Column expressions on small hand-built inputs."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tickerlake.functions.dates import business_days_ago, local_time, weekdays_between
from tickerlake.functions.numbers import (magnitude_number, percent_number, plain_number,
                                          round_half_even)
from tickerlake.functions.text import exchange_symbol, title_label, website_domain


def col_values(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {dtype}")
    return [r[0] for r in df.orderBy("i").select(expr(F.col("v"))).collect()]


def test_magnitude_number(spark):
    got = col_values(spark, ["1.5M", "2B", "1.25T", "1,250%", "12.34", "950k", "N/A", "5d",
                             "2:1", "", None, " -3.5k "], magnitude_number)
    assert got == [1.5e6, 2e9, 1.25e12, 12.5, 12.34, 950000.0, None, None, None, None, None,
                   -3500.0]


def test_magnitude_suffixes_are_case_sensitive(spark):
    assert col_values(spark, ["1.5m", "2b", "3K"], magnitude_number) == [None, None, None]


def test_percent_number_fraction_and_points(spark):
    assert col_values(spark, ["+12.5%", "-25%", "-", "1,250%", "12.5"], percent_number) == \
        [0.125, -0.25, None, 12.5, None]
    pts = col_values(spark, ["+1.25%", "-0.5%"], lambda c: percent_number(c, "points"))
    assert pts == [1.25, -0.5]


def test_plain_number(spark):
    assert col_values(spark, ["1,234.5", "-2", "+.5", "n/a", "12.5 x 800", "NaN"],
                      plain_number) == [1234.5, -2.0, 0.5, None, None, None]


def test_title_label(spark):
    got = col_values(spark, ["netIncome", "netPPE", "52WeekChange", "total_revenue"], title_label)
    assert got == ["Net Income", "Net Ppe", "52Week Change", "Total_Revenue"]


def test_exchange_symbol(spark):
    got = col_values(spark, ["AAA", "BB.", "CC.A", "DD.B.X"], exchange_symbol)
    assert got == ["AAA.L", "BB.L", "CC-A.L", "DD-B.L"]


def test_business_days_ago(spark):
    days = [dt.date(2024, 3, 4), dt.date(2024, 3, 3), dt.date(2024, 3, 1)]
    got = col_values(spark, days, lambda c: business_days_ago(c, 1), "date")
    assert got == [dt.date(2024, 3, 1), dt.date(2024, 3, 1), dt.date(2024, 2, 29)]


def test_business_days_ago_matches_brute_force(spark):
    start = dt.date(2023, 12, 1)
    days = [start + dt.timedelta(days=i) for i in range(60)]
    for n in (0, 1, 4, 5, 6, 101):
        got = col_values(spark, days, lambda c: business_days_ago(c, n), "date")
        for d, g in zip(days, got):
            rolled = d + dt.timedelta(days={5: 2, 6: 1}.get(d.weekday(), 0))
            want, k = rolled, n
            while k:
                want -= dt.timedelta(days=1)
                if want.weekday() < 5:
                    k -= 1
            assert g == want, (d, n)
        between = col_values(spark, days, lambda c: weekdays_between(business_days_ago(c, n),
                                                                     c), "date")
        assert all(b == n for d, b in zip(days, between) if d.weekday() < 5)


def test_local_time(spark):
    df = spark.createDataFrame([(dt.datetime(2021, 1, 1, 0, 0), "America/New_York"),
                                (dt.datetime(2021, 1, 1, 0, 0), "Asia/Tokyo")],
                               "ts timestamp, zone string")
    got = [r[0] for r in df.select(F.to_date(local_time("ts", "zone"))).collect()]
    assert got == [dt.date(2020, 12, 31), dt.date(2021, 1, 1)]


def test_round_half_even(spark):
    got = col_values(spark, [0.125, 1.015, 2.675, None],
                     lambda c: round_half_even(c, F.lit(2)), "double")
    assert got == [0.12, 1.01, 2.68, None]


def test_website_domain(spark):
    got = col_values(spark, ["https://www.a.example/x", "a.example", None], website_domain)
    assert got == ["a.example", "", ""]


@pytest.mark.parametrize("period,lo", [("1d", dt.date(2024, 3, 14)), ("1mo", dt.date(2024, 2, 15)),
                                       ("ytd", dt.date(2024, 1, 1)), ("1y", dt.date(2023, 3, 15)),
                                       ("max", None)])
def test_period_bounds(period, lo):
    from tickerlake.operators.bars import period_bounds
    got_lo, hi = period_bounds(period, as_of=dt.date(2024, 3, 14))
    assert hi == dt.date(2024, 3, 15) and got_lo == lo


def test_period_bounds_clamps_month_end():
    from tickerlake.operators.bars import period_bounds
    assert period_bounds("1mo", end=dt.date(2024, 3, 31))[0] == dt.date(2024, 2, 29)
    assert period_bounds("1mo", start=dt.date(2020, 1, 1), end=dt.date(2024, 3, 31))[0] == \
        dt.date(2020, 1, 1)
