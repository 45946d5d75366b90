"""Embedded-state operators on made-up quote pages."""

import datetime as dt
import json

from tickerlake.operators import statements as ST
from tickerlake.sources.embedded import quote_modules, store_entries, store_modules

SCHEMA = "payload_id long, symbol string, kind string, fetched_at timestamp, body string"


def page(store):
    doc = {"context": {"dispatcher": {"stores": {"QuoteSummaryStore": store}}}}
    return "<script>root.App.main = " + json.dumps(doc) + ";\n}(this));</script>"


def pages(spark, *stores):
    return spark.createDataFrame([(i, "A", "quote_page", dt.datetime(2026, 1, 1), page(s))
                                  for i, s in enumerate(stores)], SCHEMA)


def w(x):
    return {"raw": x, "fmt": str(x)}


def test_company_info_strongest_module_wins_even_empty(spark):
    store = {"summaryProfile": {"website": "https://www.a.example", "k": 0},
             "assetProfile": {"k": 1, "obj": {"a": [1, 2]}},
             "summaryDetail": {"k": {}, "regularMarketOpen": w(36.05), "flag": True}}
    got = {r.attribute: (r.value_text, r.value_num)
           for r in ST.company_info(store_entries(pages(spark, store))).collect()}
    assert got["k"] == (None, None)
    assert got["regularMarketPrice"] == ("36.05", 36.05)
    assert got["obj"] == ('{"a":[1,2]}', None)
    assert got["flag"] == ("true", None)
    assert got["website"] == ("https://www.a.example", None)


def test_esg_scores_skip_objects_and_label_period(spark):
    store = {"esgScores": {"maxAge": 1, "ratingYear": 2026, "ratingMonth": 3,
                           "totalEsg": w(21.5), "peerGroup": "Banks", "gmo": False,
                           "whole": w(38.0), "text": w("7"), "nested": {"a": 1}, "list": [1], "empty": {}}}
    rows = ST.esg_scores(quote_modules(pages(spark, store))).collect()
    got = {r.attribute: (r.period, r.value_text, r.value_num) for r in rows}
    assert got == {"totalEsg": ("2026-3", "21.5", 21.5), "peerGroup": ("2026-3", "Banks", None),
                   "gmo": ("2026-3", "false", None), "whole": ("2026-3", "38.0", 38.0),
                   "text": ("2026-3", "7", None)}


def test_statements_items_and_growth(spark):
    def rec(end, cash):
        return {"maxAge": 1, "endDate": w(end), "cash": cash, "other": w(1)}
    q = [rec(1798675200, w(125.0)), rec(1790726400, w(100.0))]
    store = {"balanceSheetHistoryQuarterly": {"balanceSheetStatements": q},
             "incomeStatementHistory": {"incomeStatementHistory": [
                 {"maxAge": 1, "endDate": w("2026-12-31"), "ebit": {}, "netIncome": w(7.0)}]}}
    st = ST.financial_statements(store_modules(pages(spark, store)))
    rows = {(r.statement, r.period_end, r.item): (r.item_pos, r.value) for r in st.collect()}
    assert rows[("balance", dt.date(2026, 12, 31), "cash")] == (2, 125.0)
    assert rows[("income", dt.date(2026, 12, 31), "ebit")] == (2, None)
    g = ST.period_growth(st).first()
    assert (g.cash, g.cash_prev, g.growth) == (125.0, 100.0, 0.25)
    li = ST.latest_statement_items(st).first()
    assert (li.freq, li.ebit, li.net_income) == ("yearly", None, 7.0)


def test_growth_cases(spark):
    rows = []
    for sym, (prev, cur) in {"A": (100.0, 125.0), "B": (0.0, 5.0), "C": (-100.0, -50.0)}.items():
        rows += [(sym, "balance", "quarterly", dt.date(2026, 9, 30), "cash", prev),
                 (sym, "balance", "quarterly", dt.date(2026, 12, 31), "cash", cur)]
    st = spark.createDataFrame(rows, "symbol string, statement string, freq string, "
                                     "period_end date, item string, value double")
    got = {r.symbol: r.growth for r in ST.period_growth(st).collect()}
    assert got == {"A": 0.25, "B": None, "C": -0.5}


def test_earnings_history_series(spark):
    store = {"earnings": {"financialsChart": {
        "yearly": [{"date": 2025, "revenue": w(10.0), "earnings": {}}],
        "quarterly": [{"date": "1Q2026", "revenue": w(3.0), "earnings": w(1.0)}]},
        "earningsChart": {"quarterly": [{"date": "1Q2026", "actual": w(0.5),
                                         "estimate": w(0.4)}]}}}
    rows = {(r.series, r.pos): r for r in ST.earnings_history(store_modules(pages(spark, store))).collect()}
    assert rows[("yearly", 0)].period == "2025" and rows[("yearly", 0)].earnings is None
    assert rows[("quarterly", 0)].revenue == 3.0
    assert (rows[("results", 0)].actual, rows[("results", 0)].revenue) == (0.5, None)


def test_title_labels(spark):
    st = spark.createDataFrame([("netIncome",), ("netPPE",), ("52WeekChange",), ("netIncome",)],
                               "item string")
    got = {r.item: r.title for r in ST.title_labels(st).collect()}
    assert got == {"netIncome": "Net Income", "netPPE": "Net Ppe", "52WeekChange": "52Week Change"}


def test_wrapped_and_unwrapped_modules_give_the_same_rows_without_python(spark):
    # Made-up modules with missing, empty and plain values.
    store = {
        "earnings": {"financialsChart": {"yearly": [{"date": 2025, "revenue": w(5), "earnings": {}}, {"date": 2026}]},
                     "earningsChart": {"quarterly": [{"date": "1Q2026", "actual": w(0.5), "estimate": 0.25}]}},
        "calendarEvents": {"earnings": {"earningsDate": [w(1799539200), w(1799884800)], "earningsLow": {},
                                        "earningsAverage": w(1.5)}},
        "upgradeDowngradeHistory": {"history": [{"epochGradeDate": 1799539200, "firm": "F", "toGrade": "Buy",
                                                 "fromGrade": "", "action": "up"}]},
        "cashflowStatementHistory": {"cashflowStatements": [{"endDate": w(1798675200), "netIncome": w(-3)}]}}
    page = pages(spark, store)
    for operator in (ST.earnings_history, ST.earnings_calendar, ST.recommendations, ST.financial_statements):
        got = operator(quote_modules(page))
        assert got.count() and sorted(got.collect()) == sorted(operator(store_modules(page)).collect())
        assert "Python" not in got._jdf.queryExecution().toString()
        assert "InPandas" not in got._jdf.queryExecution().toString()
