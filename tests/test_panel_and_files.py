"""The price panel against a plain pivot, and the snapshot files read back."""

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from tickerlake.operators.bars import daily_bars, panel_blocks, panel_dictionary, price_panel
from tickerlake.plans.sinks import KEEP_SPACES, write_snapshot
from tickerlake.sources.tables import LISTING_SCHEMA, read_delimited


def test_panel_matches_brute_force(spark, odd):
    feed = spark.read.parquet(f"{odd}/bar_feed.parquet")
    days = daily_bars(feed, by_symbol=False)
    symbols = sorted(r.symbol for r in days.select("symbol").distinct().limit(4).collect())
    panel = price_panel(days, symbols).collect()
    want = {}
    for r in days.filter(F.col("symbol").isin(*symbols)).collect():
        want.setdefault(r.ts, {})[r.symbol] = r.close
    assert len(panel) == len(want)
    for row in panel:
        for s in symbols:
            a, b = row[s], want[row.ts].get(s)
            assert a == b or (a != a and b != b)


def test_panel_grouped_by_field(spark, odd):
    days = daily_bars(spark.read.parquet(f"{odd}/bar_feed.parquet"), by_symbol=False)
    syms = sorted(r.symbol for r in days.select("symbol").distinct().limit(2).collect())
    cols = price_panel(days, syms, "open,close").columns
    assert cols == ["ts"] + [f"{f}_{s}" for f in ("open", "close") for s in syms]
    cols = price_panel(days, syms, "open,close", group_by="symbol").columns
    assert cols == ["ts"] + [f"{s}_{f}" for s in syms for f in ("open", "close")]


def test_panel_blocks_hold_every_price(spark, odd):
    """Blocks of three symbols, put side by side, against the bars one by one."""
    days = daily_bars(spark.read.parquet(f"{odd}/bar_feed.parquet"), by_symbol=False)
    dictionary = panel_dictionary(days, 3)
    names = {(r.block, r.place): r.symbol for r in dictionary.collect()}
    assert [names[k] for k in sorted(names)] == sorted(names.values())
    blocks = panel_blocks(days, dictionary, width=3).collect()
    assert len({(r.ts, r.block) for r in blocks}) == len(blocks)
    got = {(names[r.block, k], r.ts): str(p) for r in blocks for k, p in enumerate(r.prices) if p is not None}
    assert got == {(r.symbol, r.ts): str(r.close) for r in days.collect() if r.close is not None}


def test_panel_blocks_name_their_symbols(spark, odd):
    from tickerlake.plans import jobs
    rows = jobs.price_panel_blocks(spark, odd, "narrow").collect()
    wide = {r.ts: r.asDict() for r in jobs.price_panel(spark, odd, "narrow").collect()}
    assert len(rows) == len(wide) and all(len(r.symbols) == len(r.prices) for r in rows)
    assert all(str(wide[r.ts][s]) == str(p) for r in rows for s, p in zip(r.symbols, r.prices))


def test_realigned_bars_read_the_feed_once(spark, odd):
    """Every symbol stands at every timestamp of the longest history."""
    from tickerlake.plans import jobs
    days = daily_bars(spark.read.parquet(f"{odd}/bar_feed.parquet"))
    got = jobs.realign_bars(spark, odd)
    bars = {(r.symbol, r.ts): str(r.close) for r in days.collect()}
    stamps = {}
    for symbol, ts in bars:
        stamps.setdefault(symbol, set()).add(ts)
    longest = min(stamps, key=lambda s: (-len(stamps[s]), s))
    assert {(r.symbol, r.ts): str(r.close) for r in got.collect()} == {
        (s, ts): bars.get((s, ts), "None") for s in stamps for ts in stamps[longest]}
    final = got._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert final.count("ReusedExchange") == 1


def test_snapshot_round_trip(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    day = dt.date(2026, 12, 31)
    snap = spark.createDataFrame([("AAA", "Tech", 1.5), ("BBB", None, None)],
                                 "symbol string, sector string, roce double")
    write_snapshot(snap, root, day)
    back = read_delimited(spark, f"{root}/as_of={day}", schema=snap.schema)
    assert sorted(back.collect()) == sorted(snap.collect())


def test_delimited_round_trip_keeps_odd_text(spark):
    # Made-up listing rows with the text a delimited file gets wrong most easily.
    rows = [(" abc", "watch", "ABC.", 'Quote "Q" & Co, Ltd', "", None, "Europe/London",
             dt.date(2020, 1, 1)),
            ("ZZZ-B.L", "broad", "ZZZ.B", "Zürich Ålesund 株式会社", "Tech ", "Software",
             None, None),
            ("^IDX", "narrow", None, None, None, None, "America/New_York",
             dt.date(1999, 12, 1))]
    df = spark.createDataFrame(rows, LISTING_SCHEMA)
    for sep in ("\t", ","):
        root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
        (df.write.mode("overwrite").options(**KEEP_SPACES).option("header", True)
         .option("sep", sep).csv(root + "/f"))
        back = read_delimited(spark, root + "/f", schema=LISTING_SCHEMA, sep=sep)
        assert back.columns == df.columns
        # Spaces, quotes, separators and Unicode survive; an empty field reads as NULL.
        want = [tuple(None if v == "" else v for v in r) for r in df.collect()]
        assert sorted(map(tuple, back.collect()), key=str) == sorted(want, key=str)


def test_saved_report_and_snapshot_read_back_the_jobs(spark, odd):
    from tickerlake.plans import jobs
    report = jobs.daily_screen(spark, odd)
    back = jobs.saved_report(spark, odd)
    assert back.schema.simpleString() == report.schema.simpleString()
    assert sorted(back.collect(), key=str) == sorted(report.collect(), key=str)
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    first = jobs.saved_snapshot(spark, odd, root=root)
    snap = jobs.fundamentals_snapshot(spark, odd)
    assert first.schema.simpleString() == snap.schema.simpleString()
    assert sorted(first.collect(), key=str) == sorted(snap.collect(), key=str)
    # A second run finds every universe written and keeps the files as they are.
    assert jobs.saved_snapshot(spark, odd, root=root).count() == snap.count()


def test_empty_report_and_snapshot_read_back_empty(spark):
    from tickerlake.plans.sinks import read_written, write_reports
    day = dt.date(2026, 12, 31)
    schema = "as_of date, universe string, rule string, symbol string, roce double"
    empty = spark.createDataFrame([], schema)
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    assert write_snapshot(empty, root, day, ("universe",)) == []
    back = read_written(spark, f"{root}/as_of={day}", empty.drop("as_of").schema, ("universe",))
    assert back.count() == 0 and back.columns == ["universe", "rule", "symbol", "roce"]
    assert write_reports(empty, root + "/r", day)
    back = read_written(spark, f"{root}/r/as_of={day}", empty.drop("as_of").schema,
                        ("universe", "rule"))
    assert back.count() == 0
