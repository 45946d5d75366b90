"""Decoders of saved responses on small hand-built payloads and an exact round trip.

All payload bodies below are made up for the tests.
"""

import datetime as dt
import json

from tickerlake.operators.history import bars_with_actions, corporate_actions, price_history
from tickerlake.sources.embedded import store_entries, store_leaves, store_modules
from tickerlake.sources.feeds import isin_lookup, offset_bars, quote_history, symbol_directory
from tickerlake.sources.html import html_rows, parse_tables

SCHEMA = "payload_id long, symbol string, kind string, fetched_at timestamp, body string"
T0 = dt.datetime(2026, 1, 1)


def payloads(spark, rows):
    return spark.createDataFrame([(i, s, k, T0 + dt.timedelta(minutes=i), b)
                                  for i, (s, k, b) in enumerate(rows)], SCHEMA)


def chart_body(ts, quote, adj=None, events=None, hint=2):
    result = {"meta": {"exchangeTimezoneName": "UTC", "priceHint": hint}, "timestamp": ts,
              "indicators": {"quote": [quote]}}
    if adj is not None:
        result["indicators"]["adjclose"] = [{"adjclose": adj}]
    if events:
        result["events"] = events
    return json.dumps({"chart": {"result": [result], "error": None}})


def _field(name):
    return lambda x: x[name]


def test_html_parser_edge_cases():
    # Made-up page with entities, nbsp, an unclosed cell, thead and an empty cell.
    page = ("<table class='x y'><thead><tr><th>A&amp;B</th><th>&nbsp;C </th></tr></thead>"
            "<tr><td> 1 <b>bold</b></td><td></td><td>open cell<tr><td>2</td></table>"
            "<table><tr><th>h</th><th>i</th></tr><tr><td>&#x27;q&#x27;</td></tr></table>")
    tables = parse_tables(page)
    assert tables[0][0] == "x y"
    assert tables[0][1] == [(True, ["A&B", "C"]), (False, ["1 bold", "", "open cell"]),
                            (False, ["2"])]
    assert tables[1] == [None, [(True, ["h", "i"]), (False, ["'q'"])]]


def test_html_rows_keep_positions(spark):
    page = "<table><tr><td>a</td><td>b</td></tr></table><table><tr><td>c</td></tr></table>"
    rows = html_rows(payloads(spark, [("S", "stats_page", page)])).collect()
    assert [(r.table_pos, r.row_pos, r.cells) for r in rows] == [(0, 0, ["a", "b"]),
                                                                 (1, 0, ["c"])]


STORE = {"context": {"dispatcher": {"stores": {"QuoteSummaryStore": {
    "summaryDetail": {"open": {"raw": 1.5, "fmt": "1.50"}, "gone": {}, "note": "keep {} here"},
    "earnings": {"financialsChart": {"yearly": [{"date": 2025, "revenue": {"raw": 10, "fmt": "10"}}]}},
}}}}}


def store_page():
    return ("<html><script>root.App.main = " + json.dumps(STORE) + ";\n}(this));</script></html>")


def test_store_modules_unwrap_by_structure(spark):
    p = payloads(spark, [("S", "quote_page", store_page()), ("T", "quote_page", "<html></html>"),
                         ("U", "quote_page", "root.App.main = {broken;\n")])
    mods = {r.module: r.value_json for r in store_modules(p).collect()}
    assert mods["summaryDetail"] == '{"open":1.5,"gone":null,"note":"keep {} here"}'
    entries = {(r.module, r.key): r.value_json for r in store_entries(p).collect()}
    assert entries[("summaryDetail", "gone")] == "null"
    leaves = {r.path: (r.value_text, r.value_num) for r in store_leaves(p).collect()}
    assert leaves["summaryDetail.open"] == ("1.5", 1.5)
    assert leaves["summaryDetail.gone"] == (None, None)
    assert leaves["earnings.financialsChart.yearly.0.revenue"] == ("10", 10.0)
    assert leaves["earnings.financialsChart.yearly.0.date"] == ("2025", 2025.0)


def test_offset_feed(spark):
    body = "\n".join(["H1", "H2", "H3", "INTERVAL=60", "H5", "H6", "H7",
                      "a1600000000,1,2,0.5,1.5,10", "1,1,2,0.5,1.5,11",
                      "TIMEZONE_OFFSET=60", "3,1,2,0.5,1.5,12", "4,x,2,0.5,1.5,13", "5,1,2"])
    rows = offset_bars(payloads(spark, [("S", "intraday_feed", body)])).orderBy("line_no").collect()
    assert [int(r.ts.timestamp()) for r in rows] == [1600000000, 1600000060, 1600000180]
    assert [r.line_no for r in rows] == [8, 9, 11]


def test_quote_history_shapes(spark):
    def body(quote):
        return json.dumps({"query": {"results": None if quote is None else {"quote": quote}}})
    q = {"Symbol": "A", "Date": "2025-8-6", "Close": "2.0", "Volume": "100", "Adj_Close": "1.5"}
    p = payloads(spark, [("A", "legacy_quote", body(None)), ("A", "legacy_quote", body(q)),
                         ("A", "legacy_quote", body([q, dict(q, Date="2025-08-05",
                                                             Volume="n/a")]))])
    rows = quote_history(p).collect()
    counts = {}
    for r in rows:
        counts[r.payload_id] = counts.get(r.payload_id, 0) + 1
    assert counts == {1: 1, 2: 2}
    second = [r for r in rows if r.payload_id == 2 and r.pos == 1][0]
    assert second.trade_date == dt.date(2025, 8, 5) and second.volume is None


def test_directory(spark):
    body = ("Symbol|Security Name|A|B|C|D|ETF|E\r\nAAA|Alpha|Q|N|N|100|Y|N\r\n\r\n"
            "FILE|File Co|Q|N|N|100|N|N\nFile Creation Time: 0101|||||\r\n")
    rows = symbol_directory(payloads(spark, [(None, "directory", body)])).collect()
    assert [(r.symbol, r.etf) for r in rows] == [("AAA", True), ("FILE", False)]


def test_isin_lookup(spark):
    body = json.dumps({"Values": ["AAA|ZZ1|Alpha", "|ZZ2|Alpha", "BBB|ZZ3|Beta"]})
    search = payloads(spark, [("AAA", "isin_search", body), ("CCC", "isin_search", body),
                              ("^IDX", "isin_search", body), ("AAA-USD", "isin_search", body)])
    got = {r.symbol: r.isin for r in isin_lookup(search).collect()}
    assert got == {"AAA": "ZZ1", "CCC": None, "^IDX": None, "AAA-USD": None}


def test_price_history_failures_match_brute_force(spark, odd):
    from tickerlake.plans import jobs
    got = {r.symbol: r for r in jobs.price_history_failures(spark, odd).collect()}
    charts = (spark.read.parquet(f"{odd}/payloads.parquet").filter("kind = 'chart'")
              .select("payload_id", "symbol", "fetched_at", "body").collect())

    def usable(body):
        try:
            doc = json.loads(body)
            return doc["chart"]["result"][0]["timestamp"] is not None
        except (ValueError, TypeError, KeyError, IndexError):
            return False

    by_symbol = {}
    for r in charts:
        by_symbol.setdefault(r.symbol, []).append(r)
    failed = {s: max(rs, key=lambda r: (r.fetched_at, r.payload_id))
              for s, rs in by_symbol.items() if s is not None and not any(usable(r.body) for r in rs)}
    assert set(got) == set(failed)
    assert failed, "the odd tables hold symbols whose charts all failed"
    for s, r in failed.items():
        assert got[s].payload_id == r.payload_id and got[s].reason is not None
