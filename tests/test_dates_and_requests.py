"""Written dates, options of price histories, and tables built from several pages."""

import datetime as dt
import json

import pytest

from tickerlake.functions.dates import written_date
from tickerlake.operators.document_dates import normalize_dates, written_dates
from tickerlake.plans import jobs
from tickerlake.sources.html import html_rows

PAYLOAD = "payload_id long, symbol string, kind string, fetched_at timestamp, body string"
DAY = dt.datetime(2026, 1, 1)


def test_written_dates_mean_one_day(spark):
    day = dt.date(2026, 3, 5)
    texts = {"1772668800": day, "1772755199": day, "2026-03-05": day, "2026-3-5": day, "March 5, 2026": day,
             "mar 05, 2026": day, "-1": dt.date(1969, 12, 31), "2026-02-30": None, "Feb 30, 2026": None,
             "0000-01-01": None, "12026-01-01": None, "999999999999999": None, "soon": None, "5 March 2026": None,
             "9999-12-31": dt.date(9999, 12, 31), "Marc 5, 2026": None}
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert {r.t: r.d for r in df.select("t", written_date("t").alias("d")).collect()} == texts


def test_dates_of_every_document_kind(spark):
    # Made-up documents with the same day in four forms.
    bodies = {"options": json.dumps({"optionChain": {"result": [{"expirationDates": [1772668800, 1772668800]}]}}),
              "legacy_quote": json.dumps({"query": {"results": {"quote": {"Symbol": "A", "Date": "2026-3-5"}}}}),
              "options_page": "<select><option value='1'> March 5, 2026 </option><option></option></select>",
              "holders_page": "<table><tr><th>Holder</th><th>Date Reported</th></tr><tr><td>x</td><td>Mar 5, 2026</td></tr></table>"}
    payloads = spark.createDataFrame([(k, "A", kind, DAY, body) for k, (kind, body) in enumerate(bodies.items())], PAYLOAD)
    pages = html_rows(payloads.filter("kind = 'holders_page'"))
    got = {(r.kind, r.date_text): (r.iso_text, r.epoch_seconds, r.n_seen)
           for r in normalize_dates(written_dates(payloads, pages)).collect()}
    same = ("2026-03-05", 1772668800)
    assert got == {("options", "1772668800"): (*same, 2), ("legacy_quote", "2026-3-5"): (*same, 1),
                   ("options_page", "March 5, 2026"): (*same, 1), ("holders_page", "Mar 5, 2026"): (*same, 1)}


@pytest.fixture
def market(spark, tmp_path):
    """Made-up tables: two daily bars of one symbol and a watch list that names it."""
    stamps = [int(dt.datetime(2026, 1, d, tzinfo=dt.timezone.utc).timestamp()) for d in (5, 6)]
    quote = {k: [10.123, 20.456] for k in ("open", "high", "low", "close")} | {"volume": [1, None]}
    chart = {"chart": {"error": None, "result": [{
        "meta": {"exchangeTimezoneName": "UTC", "priceHint": 2, "dataGranularity": "1d"}, "timestamp": stamps,
        "indicators": {"quote": [quote], "adjclose": [{"adjclose": [5.0615, 20.456]}]}}]}}
    spark.createDataFrame([(1, " aa ", "chart", DAY, json.dumps(chart))], PAYLOAD).write.parquet(f"{tmp_path}/payloads.parquet")
    spark.createDataFrame([("1", "aa, zz\tAA",)], "watchlist_id string, symbols_text string").write.parquet(
        f"{tmp_path}/watchlists.parquet")
    spark.createDataFrame([("AA", "1d", dt.datetime(2026, 1, 6))], "symbol string, interval string, ts timestamp"
                          ).write.parquet(f"{tmp_path}/bar_feed.parquet")
    return str(tmp_path)


def test_history_options(spark, market):
    def opens(job, **options):
        return [r.open for r in job(spark, market, **options).orderBy("ts").collect()]

    assert opens(jobs.price_history) == [5.06, 20.46]
    assert opens(jobs.price_history, rounding=False) == pytest.approx([5.0615, 20.456])
    back = jobs.price_history(spark, market, auto_adjust=False, back_adjust=True).orderBy("ts").first()
    assert (back.open, back.close) == (5.06, 10.12)
    assert opens(jobs.price_history, period="1d") == [20.46]
    assert opens(jobs.price_history, start="2026-01-01", end="2026-01-06") == [5.06]
    rows = jobs.bulk_download(spark, market).orderBy("ts").collect()
    assert [(r.symbol, r.open, r.adj_close, r.volume) for r in rows] == [("AA", 10.123, 5.0615, 1), ("AA", 20.456, 20.456, 0)]
    assert jobs.bulk_download(spark, market, interval="1m").isEmpty()


def test_requested_symbols_without_bars_are_listed_with_a_reason(spark, market):
    got = lambda interval: {r.symbol: r.reason for r in jobs.download_failures(spark, market, interval).collect()}
    assert got("1d") == {"ZZ": "no_response"}
    assert got("1m") == {"ZZ": "no_response", "AA": "other_interval"}
    # Made-up responses: an error for one requested symbol, an outage page for one nobody asked for.
    error = json.dumps({"chart": {"result": None, "error": {"code": "Not Found", "description": "No data found"}}})
    spark.createDataFrame([(2, "ZZ", "chart", DAY, error), (3, "YY", "chart", DAY, "<html>Will be right back</html>")],
                          PAYLOAD).write.mode("append").parquet(f"{market}/payloads.parquet")
    rows = jobs.download_failures(spark, market).collect()
    assert [tuple(r) for r in rows] == [("ZZ", "provider_error", "No data found", 2)]
