"""Page operators on small made-up pages."""

import datetime as dt

import pyarrow as pa

from tickerlake.operators import pages as P
from tickerlake.sources.embedded import _explode_store
from tickerlake.sources.html import _rows_of_batches, html_rows

SCHEMA = "payload_id long, symbol string, kind string, fetched_at timestamp, body string"


def rows_of(spark, kind, page, symbol="A"):
    df = spark.createDataFrame([(1, symbol, kind, dt.datetime(2026, 1, 1), page)], SCHEMA)
    return html_rows(df)


def test_company_ratios_first_table_wins(spark):
    # Made-up ratios page.
    page = ("<table class='full vertical'><tr><td>ROCE (%)</td><td>1.5</td><td>Sector</td>"
            "<td> Tech </td></tr><tr><td>ROCE (%)</td><td>2.5</td><td></td><td>x</td></tr></table>"
            "<table class='full vertical'><tr><td>ROCE (%)</td><td>9</td><td>P/E Ratio</td>"
            "<td>n/a</td></tr></table><table><tr><td>ROCE (%)</td><td>7</td></tr></table>")
    got = {r.attribute: (r.value_text, r.value_num)
           for r in P.company_ratios(rows_of(spark, "ratios_page", page)).collect()}
    assert got == {"ROCE (%)": ("2.5", 2.5), "Sector": ("Tech", None), "P/E Ratio": ("n/a", None)}


def test_metric_lookup_first_substring_match(spark):
    page = ("<table><tr><td>Total Cash (mrq)</td><td>2B</td></tr>"
            "<tr><td>Total Cash Per Share (mrq)</td><td>4.5</td></tr>"
            "<tr><td></td><td></td></tr><tr><td>EBITDA</td><td>N/A</td></tr></table>")
    stats = P.key_stats(rows_of(spark, "stats_page", page))
    assert [r.pos for r in stats.collect()] == [0, 1, 2]
    got = {r.metric: r.value_num for r in P.metric_lookup(stats).collect()}
    assert got == {"Total Cash": 2e9, "EBITDA": None}


def test_sector_median(spark):
    ratios = spark.createDataFrame(
        [("A", "ROCE (%)", "1", 1.0), ("A", "Sector", "S", None),
         ("B", "ROCE (%)", "2", 2.0), ("B", "Sector", "S", None),
         ("C", "ROCE (%)", "100", 100.0), ("C", "Sector", "S", None),
         ("D", "ROCE (%)", "n/a", None), ("D", "Sector", "S", None),
         ("E", "ROCE (%)", "5", 5.0), ("E", "Sector", "n/a", None)],
        "symbol string, attribute string, value_text string, value_num double")
    assert [(r.sector, r.median_roce, r.n_companies) for r in P.sector_median(ratios).collect()] \
        == [("S", 2.0, 3)]


def test_holders_without_later_tables(spark):
    page = "<table><tr><td>1.25%</td><td>Insiders</td></tr></table>"
    rows = P.holder_tables(rows_of(spark, "holders_page", page)).collect()
    assert [(r.holder_kind, r.holder, r.pct_out) for r in rows] == [("major", "Insiders", 0.0125)]


def test_valuation_measures(spark):
    page = ("<table><tr><td>x</td><td>1</td></tr></table><table><thead><tr><th></th>"
            "<th>Current</th><th>9/30/2026</th></tr></thead><tr><td>Trailing P/E</td>"
            "<td>1.5k</td><td>N/A</td></tr></table>")
    got = [(r.col, r.period, r.value_num, r.is_current)
           for r in P.valuation_measures(rows_of(spark, "stats_page", page)).collect()]
    assert sorted(got) == [(1, "Current", 1500.0, True), (2, "9/30/2026", None, False)]


def test_coerce_numbers_matches_brute_force(spark, odd):
    import re
    from tickerlake.functions.numbers import PLAIN_DECIMAL
    from tickerlake.plans import jobs
    out = jobs.coerce_numbers(spark, odd).collect()
    assert out
    pattern = re.compile(PLAIN_DECIMAL)
    numbers = 0
    for r in out:
        t = None if r.value_text is None else r.value_text.strip(" ").replace(",", "")
        want = float(t) if t is not None and pattern.fullmatch(t) else None
        assert r.value_num == want, (r.value_text, r.value_num)
        numbers += want is not None
    assert 0 < numbers < len(out)
    # Every data cell of every page appears once.
    rows = html_rows(spark.read.parquet(f"{odd}/payloads.parquet")
                     .filter("kind LIKE '%\\\\_page'"))
    cells = rows.filter("NOT is_header").selectExpr("sum(size(cells))").first()[0]
    assert len(out) == cells


def test_pages_without_tables_give_no_rows(spark):
    """Whole batches of pages without a table, without a body, and no pages at all."""
    for bodies in ([None], ["", "<p>no table</p>"], []):
        pages = spark.createDataFrame(
            [(k, "A", "stats_page", dt.datetime(2026, 1, 1), b) for k, b in enumerate(bodies)], SCHEMA)
        assert html_rows(pages).collect() == []
        assert P.key_stats(html_rows(pages)).collect() == []


def test_company_ratios_take_rows_of_four_cells_only(spark):
    page = ("<table class='full vertical'><tr><td>P/E Ratio</td><td>5</td></tr></table>"
            "<table class='full vertical'><tr><td>A</td><td>1</td><td>B</td><td>2</td></tr>"
            "<tr><td>C</td><td>3</td><td>D</td><td>4</td><td>E</td></tr></table>"
            "<table class='full vertical'><tr><td>F</td><td>1</td><td>G</td><td>2</td></tr></table>")
    assert {r.attribute for r in P.company_ratios(rows_of(spark, "ratios_page", page)).collect()} == {"A", "B"}


def test_quote_page_without_tables_keeps_its_price(spark):
    prices = spark.createDataFrame([("A", 12.5), ("B", 3.0)], "symbol string, close double")
    symbols = spark.createDataFrame([("A",), ("A",), ("C",)], "symbol string")
    got = P.quote_table(rows_of(spark, "quote_page", "<p>no table</p>"), prices, symbols).collect()
    assert [tuple(r) for r in got] == [("A", 1, "Quote Price", "12.5", 12.5)]


def page_batch(body: str, n: int) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({"payload_id": list(range(n)), "kind": ["made_up_page"] * n, "symbol": ["A"] * n,
                                       "body": [body] * n})


def test_embedded_values_of_many_pages_come_in_pieces(spark):
    """400 pages of 20 kB arrive in one batch; no piece holds the values of more than about 1 MB of them."""
    store = '{"context": {"dispatcher": {"stores": {"QuoteSummaryStore": {"price": {"x": {"raw": 1.50}, "y": {}}}}}}}'
    body = f"root.App.main = {store};" + " " * 20_000
    pieces = list(_explode_store([page_batch(body, 400)], "leaves"))
    assert max(p.num_rows for p in pieces) <= 2 * 54
    assert [r for p in pieces for r in zip(*p.to_pydict().values())] == [
        r for k in range(400) for r in ((k, "A", "price.x", "1.50", 1.5), (k, "A", "price.y", None, None))]


def test_rows_of_many_pages_come_in_pieces(spark):
    """As above, for table rows; every row of every page is there, in order."""
    body = "<table><tr><td>a</td></tr><tr><td>1</td></tr></table>" + " " * 20_000
    pieces = list(_rows_of_batches([page_batch(body, 400)]))
    assert max(p.num_rows for p in pieces) <= 2 * 54
    assert [r for p in pieces for r in zip(p["payload_id"].to_pylist(), p["row_pos"].to_pylist(), p["cells"].to_pylist())] == [
        r for k in range(400) for r in ((k, 0, ["a"]), (k, 1, ["1"]))]
