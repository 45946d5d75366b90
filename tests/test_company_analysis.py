"""Option sentiment, portfolios, trailing years, watch lists and rating outcomes, worked by hand."""

import datetime as dt
import json

import numpy as np
import pytest

from tickerlake.operators.bars import session_days
from tickerlake.operators.company_analysis import fund_portfolios, option_sentiment, trailing_financials
from tickerlake.operators.returns import rating_outcomes
from tickerlake.operators.watchlists import watchlist_correlations, watchlist_performance

UTC = dt.timezone.utc
BARS = "symbol string, ts timestamp, adj_close double"


def at(day: int, hour: int = 0) -> dt.datetime:
    return dt.datetime(2026, 3, day, hour, tzinfo=UTC)


def test_option_sentiment_of_the_newest_response(spark):
    day = dt.date(2026, 6, 19)
    rows = [("A", day, at(1), 1, "call", 10.0, 99, 99),  # an older response
            ("A", day, at(2), 2, "call", 10.0, 4, 10), ("A", day, at(2), 2, "call", 20.0, None, 0),
            ("A", day, at(2), 2, "put", 20.0, 2, 5), ("A", day, at(2), 2, "put", None, 50, 50),
            ("B", day, at(2), 3, "put", 5.0, 1, None), ("B", day, at(2), 3, "put", 6.0, 1, None),
            ("C", day, at(2), 4, "call", 1.0, 0, 1), ("C", day, at(2), 4, "put", 1.0, 0, 1), ("C", day, at(2), 4, "put", 0.5, 0, 0),
            (None, day, at(2), 5, "put", 5.0, 1, 1), ("A", None, at(3), 6, "put", 5.0, 1, 1)]
    chain = spark.createDataFrame(rows, "symbol string, expiration date, fetched_at timestamp, payload_id long, side string, "
                                        "strike double, volume long, open_interest long")
    got = {r.symbol: tuple(r)[2:] for r in option_sentiment(chain).collect()}
    # At 10 the put pays 5 x 10; at 20 the calls pay 10 x 10.
    assert got == {"A": (2, 1, 0.5, 0.5, 10.0, 50.0), "B": (0, 2, None, None, None, None),
                   "C": (1, 2, None, 1.0, 1.0, 0.0)}


def test_portfolios_count_the_latest_report_once(spark):
    new, old = dt.date(2026, 3, 31), dt.date(2025, 12, 31)
    rows = [("X", "major", "Insiders", 1, 1.0, None, None), ("X", "institutional", " Big Fund", 9, 90.0, old, 0.1),
            ("X", "fund", "BIG FUND ", 3, 30.0, new, 0.1), ("Y", "institutional", "big fund", 1, 10.0, new, 0.2),
            ("Z", "fund", "Big Fund", 1, None, new, None), ("X", "fund", " ", 1, 5.0, new, 0.1), ("X", "fund", "Nil", 1, 0.0, new, 0.1)]
    holders = spark.createDataFrame(rows, "symbol string, holder_kind string, holder string, shares long, value double, "
                                          "date_reported date, pct_out double")
    got = {(r.holder, r.symbol): (r.shares, r.weight, r.value_rank, r.n_holdings) for r in fund_portfolios(holders).collect()}
    assert got == {("BIG FUND", "X"): (3, 0.75, 1, 3), ("BIG FUND", "Y"): (1, 0.25, 2, 3), ("BIG FUND", "Z"): (1, None, None, 3),
                   ("NIL", "X"): (1, None, 1, 1)}


def test_a_trailing_year_needs_four_whole_quarters(spark):
    ends = [dt.date(2025, 12, 31), dt.date(2025, 9, 30), dt.date(2025, 6, 30), dt.date(2025, 3, 31), dt.date(2024, 12, 31)]
    rows = [(s, "income", "quarterly", e, item, v) for s in ("FULL", "HOLE") for e in ends
            for item, v in (("totalRevenue", 100.0), ("netIncome", None if s == "HOLE" and e == ends[2] else 10.0))]
    rows += [("FULL", "cashflow", "quarterly", e, item, v) for e in ends[:4]
             for item, v in (("totalCashFromOperatingActivities", 7.0), ("capitalExpenditures", -2.0))]
    rows += [("FULL", "balance", "quarterly", ends[0], "totalStockholderEquity", 80.0), ("FULL", "balance", "quarterly", ends[1], "longTermDebt", 5.0),
             ("SHORT", "income", "quarterly", ends[0], "totalRevenue", 1.0), ("YEARLY", "income", "yearly", ends[0], "totalRevenue", 1.0)]
    items = spark.createDataFrame(rows, "symbol string, statement string, freq string, period_end date, item string, value double")
    got = {r.symbol: tuple(r)[2:] for r in trailing_financials(items).collect()}
    assert got == {"FULL": (400.0, 40.0, 20.0, 0.1, 0.5, None), "HOLE": (400.0, None, None, None, None, None),
                   "SHORT": (None,) * 6}


def test_watch_lists_start_at_the_first_bar_after_their_day(spark):
    bars = spark.createDataFrame([("A", at(1), 1.0), ("A", at(2), 2.0), ("A", at(5, 1), 4.0), ("A", at(5, 2), 8.0), ("B", at(5), 5.0)], BARS)
    lists = spark.createDataFrame([(1, "o", "a,, A\tzz", at(1, 23)), (2, "o", "A", at(3)), (3, "o", None, at(2)), (4, "o", "A B", at(5)),
                                   (5, "o", "b", dt.datetime(2020, 1, 1, tzinfo=UTC))],
                                  "watch_id long, owner string, symbols_text string, created_at timestamp")
    got = {r.watch_id: tuple(r)[3:] for r in watchlist_performance(lists, bars).collect()}
    assert got == {1: (2, 1, 3.0, 1.5), 2: (1, 1, 1.0, 0.5), 3: (0, 0, None, 0.5), 4: (2, 0, None, None), 5: (1, 1, 0.0, 3.5)}
    assert watchlist_performance(lists.limit(0), bars).count() == 0


def test_pairs_on_a_list_correlate_over_common_dates(spark):
    series = {"A": [0.1, 0.2, 0.3, None], "B": [0.2, 0.4, 0.6, 0.1], "C": [0.5, 0.5, 0.5, 0.5], "D": [0.3, None, None, None]}
    returns = spark.createDataFrame([(s, dt.date(2026, 3, k + 1), v) for s, vs in series.items() for k, v in enumerate(vs)],
                                    "symbol string, trade_date date, ret double")
    lists = spark.createDataFrame([("b a c",), ("A,B,a",), ("D A",), (None,)], "symbols_text string")
    got = {(r.symbol_a, r.symbol_b): (r.n_lists, r.n_days, r.correlation) for r in watchlist_correlations(lists, returns).collect()}
    assert got == {("A", "B"): (2, 3, pytest.approx(1.0)), ("A", "C"): (1, 3, None), ("B", "C"): (1, 4, None)}


def test_pairs_are_not_joined_date_by_date(spark):
    """Every pair of 40 symbols over 60 dates: rows in between grow with symbols, not with pairs times dates."""
    rng = np.random.default_rng(3)
    moves = {f"S{k:02d}": rng.normal(size=60) for k in range(40)}
    returns = spark.createDataFrame([(s, dt.date(2026, 1, 1) + dt.timedelta(k), float(v)) for s, vs in moves.items()
                                     for k, v in enumerate(vs)], "symbol string, trade_date date, ret double")
    lists = spark.createDataFrame([(" ".join(moves),)], "symbols_text string")
    pairs = watchlist_correlations(lists, returns)
    assert "trade_date" not in pairs._jdf.queryExecution().optimizedPlan().toString()
    got = {(r.symbol_a, r.symbol_b): r.correlation for r in pairs.collect()}
    assert got == {(a, b): pytest.approx(np.corrcoef(moves[a], moves[b])[0, 1]) for a in moves for b in moves if a < b}


def test_a_rating_change_enters_on_the_next_day(spark):
    bars = spark.createDataFrame([("A", at(d), p) for d, p in ((1, 1.0), (2, 2.0), (4, 3.0))]
                                 + [("B", at(2), 1.0), ("B", at(3), 1.0)], BARS)
    rows = [("A", at(1, 9), "F", "Buy", "", "up"), ("A", at(1, 9), "F", "Buy", "", "up"), ("A", at(2), "F", "Buy", "", "up"),
            ("A", None, "F", "Buy", "", "up"), ("A", dt.datetime(2020, 1, 1, tzinfo=UTC), None, "Buy", "", None), ("Z", at(1), "F", "", "", "up")]
    changes = spark.createDataFrame(rows, "symbol string, graded_at timestamp, firm string, to_grade string, from_grade string, action string")
    got = {tuple(r)[:3]: tuple(r)[3:] for r in rating_outcomes(changes, bars, (1,)).collect()}
    assert got == {("F", "up", 1): (1, 0.5, 0.25), (None, None, 1): (1, 1.0, 0.0)}


def test_session_days_follow_the_exchange_date(spark):
    rows = [("A", "1m", at(2, 23), 1.0, 3.0, 1.0, 2.0, 2.0, 1, "Asia/Tokyo"), ("A", "1m", at(3, 1), 2.0, 5.0, 2.0, 4.0, None, 3, "Asia/Tokyo"),
            ("A", "15m", at(3, 1), 2.0, 5.0, 2.0, 4.0, 4.0, 0, "Asia/Tokyo")]
    bars = spark.createDataFrame(rows, "symbol string, interval string, ts timestamp, open double, high double, low double, "
                                       "close double, adj_close double, volume long, zone string")
    got = {r.interval: tuple(r)[2:] for r in session_days(bars).collect()}
    day = dt.date(2026, 3, 3)
    assert got == {"1m": (day, 1.0, 5.0, 1.0, 4.0, None, 4, 3.5, 2), "15m": (day, 2.0, 5.0, 2.0, 4.0, 4.0, 0, None, 1)}
