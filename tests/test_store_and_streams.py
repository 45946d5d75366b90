"""The stored bars table, the streams, the payload ingest and the sinks."""

import datetime as dt
import os
import tempfile
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import functions as F

from tickerlake.operators.bars import latest_price, resample_bars
from tickerlake.plans.bar_store import (BAR_COLUMNS, _new_number, live_copies, merge_feed, read_bars,
                                        read_quarantine)
from tickerlake.plans.sinks import write_reports, write_snapshot
from tickerlake.streaming.bars import run_latest_prices, run_rollup

from .compare import spark_rows


def scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_merge_is_idempotent_and_order_free(spark, odd):
    feed = spark.read.parquet(f"{odd}/bar_feed.parquet")
    one = scratch()
    merge_feed(spark, one, feed)
    first = spark_rows(read_bars(spark, one))
    merge_feed(spark, one, feed)
    assert spark_rows(read_bars(spark, one)) == first
    reasons = {r.reason for r in read_quarantine(spark, one).collect()}
    assert reasons and reasons <= {"missing_price", "low_above_high", "negative_volume"}
    a, b = feed.randomSplit([0.5, 0.5], seed=7)
    two = scratch()
    merge_feed(spark, two, b)
    merge_feed(spark, two, a)
    assert spark_rows(read_bars(spark, two)) == first


def test_unfinished_version_is_ignored(spark, odd):
    feed = spark.read.parquet(f"{odd}/bar_feed.parquet")
    store = scratch()
    merge_feed(spark, store, feed)
    before = spark_rows(read_bars(spark, store))
    # A crashed merge leaves partition copies without their commit marker.
    crashed = feed.filter(F.col("interval") == "1d").limit(3).select(*BAR_COLUMNS)
    crashed.write.parquet(f"{store}/bars/interval=1d/month=202612/c=2")
    assert spark_rows(read_bars(spark, store)) == before
    assert merge_feed(spark, store, feed) == 3
    assert spark_rows(read_bars(spark, store)) == before


def test_merge_rewrites_only_touched_months(spark, odd):
    feed = spark.read.parquet(f"{odd}/bar_feed.parquet")
    store = scratch()
    early = feed.filter(F.col("ts") < F.lit(dt.datetime(2026, 12, 1)))
    merge_feed(spark, store, early)
    before = live_copies(spark, store)
    late = feed.filter(F.col("ts") >= F.lit(dt.datetime(2026, 12, 1)))
    merge_feed(spark, store, late)
    after = live_copies(spark, store)
    # Partitions before December keep their first copy; December is new.
    assert all(after[k] == v for k, v in before.items() if k[1] < 202612)
    assert all(k[1] == 202612 for k in set(after) - set(before))
    whole = scratch()
    merge_feed(spark, whole, feed)
    assert spark_rows(read_bars(spark, store)) == spark_rows(read_bars(spark, whole))


def _stage(df, folder, n):
    df.repartitionByRange(n, "fetched_at").write.mode("overwrite").parquet(folder)
    files = sorted(f for f in os.listdir(folder) if f.startswith("part-"))
    for i, f in enumerate(files):
        os.utime(os.path.join(folder, f), (1_600_000_000 + i, 1_600_000_000 + i))
    return files


def test_rollup_stream_equals_batch_on_closed_buckets(spark, sf001):
    feed = spark.read.parquet(f"{sf001}/bar_feed.parquet").filter(F.col("interval") == "1m")
    run = scratch()
    feed.write.parquet(f"{run}/src")
    out = run_rollup(spark, f"{run}/src", f"{run}/sink", f"{run}/ck", file_glob="part-*",
                     max_files_per_trigger=None)
    horizon = feed.agg(F.max("ts")).first()[0] - dt.timedelta(hours=1)
    batch = (feed.withColumn("bucket_start", F.window("ts", "30 minutes").start)
             .groupBy("symbol", "interval", "bucket_start")
             .agg(F.coalesce(F.sum("volume"), F.lit(0)).alias("volume"), F.count(F.lit(1)).alias("n_bars"))
             .filter(F.col("bucket_start") + F.expr("INTERVAL 30 MINUTES") <= F.lit(horizon)))
    got = out.select("symbol", "interval", "bucket_start", "volume", "n_bars")
    assert spark_rows(got) == spark_rows(batch.select(*got.columns))
    # A rerun with the same checkpoint emits nothing new.
    again = run_rollup(spark, f"{run}/src", f"{run}/sink", f"{run}/ck", file_glob="part-*",
                       max_files_per_trigger=None)
    assert again.count() == out.count()


def test_rollup_prices_match_resample(spark, sf001):
    feed = spark.read.parquet(f"{sf001}/bar_feed.parquet").filter(F.col("interval") == "1m")
    clean = feed.dropDuplicates(["symbol", "interval", "ts"])
    run = scratch()
    clean.write.parquet(f"{run}/src")
    out = run_rollup(spark, f"{run}/src", f"{run}/sink", f"{run}/ck", file_glob="part-*",
                     max_files_per_trigger=None)
    ref = resample_bars(clean, 30).select("symbol", "bucket_start", "high", "low")
    got = out.select("symbol", "bucket_start", "high", "low")
    assert spark_rows(got.join(ref, ["symbol", "bucket_start"], "left_anti")) == \
        spark_rows(got.limit(0))
    assert spark_rows(got) == spark_rows(ref.join(got.select("symbol", "bucket_start"),
                                                  ["symbol", "bucket_start"]))


def test_late_rows_are_dropped(spark):
    schema = ("symbol string, interval string, ts timestamp, open double, high double, "
              "low double, close double, adj_close double, volume long, fetched_at timestamp, "
              "source string")
    t = dt.datetime(2026, 1, 5, 10, 0)

    def bar(minutes, vol):
        ts = t + dt.timedelta(minutes=minutes)
        return ("A", "1m", ts, 1.0, 1.0, 1.0, 1.0, 1.0, vol, ts, "s")

    run = scratch()
    spark.createDataFrame([bar(0, 1), bar(200, 2)], schema).coalesce(1) \
        .write.parquet(f"{run}/src/a")
    os.makedirs(f"{run}/flat")
    for sub, stamp in (("a", 1_600_000_000),):
        for f in os.listdir(f"{run}/src/{sub}"):
            if f.startswith("part-"):
                os.rename(f"{run}/src/{sub}/{f}", f"{run}/flat/{sub}-{f}")
                os.utime(f"{run}/flat/{sub}-{f}", (stamp, stamp))
    out = run_rollup(spark, f"{run}/flat", f"{run}/sink", f"{run}/ck", file_glob="*.parquet")
    assert [r.n_bars for r in out.collect()] == [1]
    # Made-up late row: its bucket closed long before, so the stream drops it.
    spark.createDataFrame([bar(5, 9), bar(400, 3)], schema).coalesce(1) \
        .write.parquet(f"{run}/src/b")
    for f in os.listdir(f"{run}/src/b"):
        if f.startswith("part-"):
            os.rename(f"{run}/src/b/{f}", f"{run}/flat/b-{f}")
    out = run_rollup(spark, f"{run}/flat", f"{run}/sink", f"{run}/ck", file_glob="*.parquet")
    got = sorted((r.bucket_start, r.volume) for r in out.collect())
    assert got == [(t, 1), (t + dt.timedelta(minutes=180), 2)]


def test_latest_price_stream_keeps_state_across_restarts(spark, sf001):
    feed = spark.read.parquet(f"{sf001}/bar_feed.parquet")
    run = scratch()
    files = _stage(feed, f"{run}/all", 4)
    os.makedirs(f"{run}/src")
    for f in files[:2]:
        os.rename(f"{run}/all/{f}", f"{run}/src/{f}")
    run_latest_prices(spark, f"{run}/src", f"{run}/table", f"{run}/ck", file_glob="part-*")
    for f in files[2:]:
        os.rename(f"{run}/all/{f}", f"{run}/src/{f}")
    got = run_latest_prices(spark, f"{run}/src", f"{run}/table", f"{run}/ck", file_glob="part-*")
    assert spark_rows(got) == spark_rows(latest_price(feed).select(*got.columns))


def test_latest_prices_write_changed_symbols_only(spark):
    """Ten symbols at first, then one at a time; a full copy every third batch, and a restart."""
    day = dt.datetime(2026, 1, 5)
    schema = "symbol string, interval string, ts timestamp, close double, fetched_at timestamp, source string"
    run = scratch()
    os.makedirs(f"{run}/src")

    def arrive(n, rows):
        folder = f"{run}/staged-{n}"
        spark.createDataFrame([(s, "1d", day + dt.timedelta(t), c, day, "s") for s, t, c in rows],
                              schema).coalesce(1).write.parquet(folder)
        (file,) = [f for f in os.listdir(folder) if f.startswith("part-")]
        os.utime(f"{folder}/{file}", (1_600_000_000 + n, 1_600_000_000 + n))
        os.rename(f"{folder}/{file}", f"{run}/src/{n}-{file}")

    def latest():
        got = run_latest_prices(spark, f"{run}/src", f"{run}/table", f"{run}/ck", file_glob="*.parquet",
                                max_files_per_trigger=1, compact_every=3)
        return {r.symbol: r.close for r in got.collect()}

    want = {f"S{k}": float(k) for k in range(10)}
    arrive(0, [(s, 0, c) for s, c in want.items()])
    for n in range(1, 5):
        arrive(n, [(f"S{n}", n, 100.0 + n)])
        want[f"S{n}"] = 100.0 + n
    assert latest() == want
    arrive(5, [("S1", 0, -1.0), ("S7", 9, 7.5)])  # the first one is older than what is known
    assert latest() == want | {"S7": 7.5}
    written = [spark.read.parquet(f"{run}/table/changes/batch={b}").count() for b in range(6)]
    assert written == [10, 1, 1, 1, 1, 2]
    assert sorted(d for d in os.listdir(f"{run}/table/full")) == ["batch=2", "batch=5"]


def test_reports_skip_finished_day_and_empty_rules(spark):
    root = scratch()
    day = dt.date(2026, 12, 31)
    report = spark.createDataFrame(
        [(day, "broad", "cross_above", "AAA", "Alpha"), (day, "narrow", "volume_dry", "BBB", "B")],
        "as_of date, universe string, rule string, symbol string, company_name string")
    assert write_reports(report, root, day)
    folder = f"{root}/as_of={day.isoformat()}"
    assert sorted(os.listdir(f"{folder}/universe=broad")) == ["rule=cross_above"]
    assert not write_reports(report, root, day)


def test_snapshot_skips_existing_partitions(spark):
    root = scratch()
    day = dt.date(2026, 12, 31)
    snap = spark.createDataFrame([("broad", "AAA", 1.0)], "universe string, symbol string, x double")
    assert write_snapshot(snap, root, day, ("universe",)) == ["broad"]
    more = snap.union(spark.createDataFrame([("narrow", "BBB", 2.0)], snap.schema))
    assert write_snapshot(more, root, day, ("universe",)) == ["narrow"]
    back = spark.read.option("sep", "\t").option("header", True).csv(f"{root}/as_of={day}")
    assert back.count() == 2


def test_a_draft_of_another_merge_is_no_number(spark, tmp_path):
    """A draft's made-up name may end in digits."""
    (tmp_path / "numbers").mkdir()
    for name in ("3", "_draft-0f6558025703"):
        (tmp_path / "numbers" / name).touch()
    assert _new_number(spark, str(tmp_path)) == 4


def test_merges_at_the_same_time_lose_nothing(spark, odd):
    feed = spark.read.parquet(f"{odd}/bar_feed.parquet")
    parts = feed.randomSplit([0.3, 0.3, 0.4], seed=3)
    store, whole = scratch(), scratch()
    with ThreadPoolExecutor(3) as pool:
        numbers = list(pool.map(lambda part: merge_feed(spark, store, part), parts))
    assert len(set(numbers)) == 3
    merge_feed(spark, whole, feed)
    assert spark_rows(read_bars(spark, store)) == spark_rows(read_bars(spark, whole))


def test_of_two_runs_at_once_one_result_stands(spark):
    """Each run would write other rows; what is there afterwards comes from one of them."""
    day = dt.date(2026, 12, 31)
    schema = "as_of date, universe string, rule string, symbol string"
    runs = [spark.createDataFrame([(day, u, "cross_above", f"{u}{k}") for u in ("broad", "narrow")], schema)
            for k in range(4)]
    with ThreadPoolExecutor(4) as pool:
        root = scratch()
        won = list(pool.map(lambda run: write_reports(run, root, day), runs))
        assert sum(won) == 1
        back = spark.read.option("sep", "\t").option("header", True).csv(f"{root}/as_of={day}")
        k = won.index(True)
        assert sorted(r.symbol for r in back.collect()) == [f"broad{k}", f"narrow{k}"]
        root = scratch()
        won = list(pool.map(lambda run: write_snapshot(run, root, day, ("universe",)), runs))
        assert sorted(sum(won, [])) == ["broad", "narrow"]
        back = spark.read.option("sep", "\t").option("header", True).csv(f"{root}/as_of={day}")
        assert sorted(r.symbol for r in back.collect()) == sorted(
            f"{u}{k}" for k, universes in enumerate(won) for u in universes)
    assert os.listdir(f"{root}/_attempts") == []


def test_merge_writes_one_file_per_bucket(spark, odd):
    feed = spark.read.parquet(f"{odd}/bar_feed.parquet")
    small = scratch()
    merge_feed(spark, small, feed, rows_per_file=500)
    whole = scratch()
    merge_feed(spark, whole, feed)
    assert spark_rows(read_bars(spark, small)) == spark_rows(read_bars(spark, whole))
    for (interval, month), path in live_copies(spark, small).items():
        folder = path.split(":", 1)[-1]
        files = [f for f in os.listdir(folder) if f.endswith(".parquet")]
        rows = spark.read.parquet(path).count()
        assert 1 <= len(files) <= -(-rows // 500) + 1, (interval, month, len(files), rows)
    for path in live_copies(spark, whole).values():
        folder = path.split(":", 1)[-1]
        assert len([f for f in os.listdir(folder) if f.endswith(".parquet")]) == 1


def test_report_after_crash_is_redone(spark):
    root = scratch()
    day = dt.date(2026, 12, 31)
    folder = f"{root}/as_of={day.isoformat()}"
    # A crashed run leaves a partial rule folder and no _SUCCESS marker.
    os.makedirs(f"{folder}/universe=broad/rule=volume_dry")
    with open(f"{folder}/universe=broad/rule=volume_dry/part-00000.csv", "w") as fh:
        fh.write("symbol\tcompany_name\nZZZ\tpartial\n")
    report = spark.createDataFrame([(day, "broad", "cross_above", "AAA", "Alpha")],
                                   "as_of date, universe string, rule string, symbol string, "
                                   "company_name string")
    assert write_reports(report, root, day)
    assert os.path.exists(f"{folder}/_SUCCESS")
    assert sorted(os.listdir(f"{folder}/universe=broad")) == ["rule=cross_above"]
    back = spark.read.option("sep", "\t").option("header", True).csv(folder)
    assert [(r.symbol, r.rule) for r in back.collect()] == [("AAA", "cross_above")]


def test_read_bars_as_of_each_merge(spark, odd):
    feed = spark.read.parquet(f"{odd}/bar_feed.parquet")
    cut = F.lit(dt.datetime(2026, 6, 1))
    first, second = feed.filter(F.col("fetched_at") < cut), feed.filter(F.col("fetched_at") >= cut)
    store = scratch()
    v1 = merge_feed(spark, store, first)
    v2 = merge_feed(spark, store, second)
    only_first = scratch()
    merge_feed(spark, only_first, first)
    assert spark_rows(read_bars(spark, store, v1)) == spark_rows(read_bars(spark, only_first))
    assert spark_rows(read_bars(spark, store, v2)) == spark_rows(read_bars(spark, store))
    assert read_bars(spark, store, 0) is None


def test_command_line_daily_screen_writes_once(spark, odd, capsys):
    from tickerlake import cli
    out = scratch()
    assert cli.main(["daily-screen", "--data", odd, "--out", out, "--as-of", "2026-12-31"]) == 0
    folder = f"{out}/as_of=2026-12-31"
    assert os.path.exists(f"{folder}/_SUCCESS")
    assert any(d.startswith("universe=") for d in os.listdir(folder))
    assert cli.main(["daily-screen", "--data", odd, "--out", out, "--as-of", "2026-12-31"]) == 0
    assert "already complete" in capsys.readouterr().out
