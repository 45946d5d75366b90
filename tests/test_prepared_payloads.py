"""The prepared table of saved responses, and the commit log behind it."""

import os
import tempfile
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tickerlake.plans import jobs
from tickerlake.plans.commit_log import append, entries
from tickerlake.plans.prepared_payloads import _with_tables, prepare, read_prepared

from .compare import spark_rows

PAGE_AND_CHART_JOBS = ("html_tables_job", "key_stats", "company_ratios", "quote_table", "price_history", "bulk_download",
                       "recommendations", "company_info", "scan_payloads", "option_chain", "index_members", "sector_median")


def test_of_two_appends_one_wins(spark):
    log = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    with ThreadPoolExecutor(8) as pool:
        won = list(pool.map(lambda k: append(spark, log, {}, f"run {k}"), range(8)))
    assert sum(won) == 1
    first = entries(spark, log)
    assert first == {1: f"run {won.index(True)}"}
    assert append(spark, log, first, "next") and not append(spark, log, first, "late")
    assert entries(spark, log) == first | {2: "next"}


@pytest.fixture(scope="module")
def prepared(spark):
    """The test tables with responses prepared in two steps, and without any bodies of pages or charts left to parse."""
    source = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name in ("bar_feed", "listings", "watchlists", "session_hours"):
        os.symlink(f"{source}/{name}.parquet", f"{folder}/{name}.parquet")
    payloads, store = spark.read.parquet(f"{source}/payloads.parquet"), f"{folder}/payloads.prepared"
    first = payloads.filter("payload_id % 3 <> 0")
    assert prepare(spark, first, store) == first.count()
    # What is known already is not read again, so its bodies may be gone.
    late = payloads.withColumn("body", F.when(F.col("payload_id") % 3 == 0, F.col("body")))
    assert prepare(spark, late, store) == payloads.count() - first.count()
    assert prepare(spark, late, store) == 0
    return source, folder


@pytest.mark.parametrize("name", PAGE_AND_CHART_JOBS)
def test_jobs_give_the_same_rows_from_prepared_payloads(spark, prepared, name):
    source, folder = prepared
    job = getattr(jobs, name)
    assert spark_rows(job(spark, folder)) == spark_rows(job(spark, source))


def test_page_jobs_parse_nothing_and_read_no_bodies(spark, prepared):
    _, folder = prepared
    for job in (jobs.key_stats, jobs.html_tables_job, jobs.metric_lookup):
        plan = job(spark, folder)._jdf.queryExecution().executedPlan().toString()
        assert "InArrow" not in plan and "body" not in plan


def test_a_late_older_response_displaces_nothing(spark, prepared):
    _, folder = prepared
    store = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    everything = read_prepared(spark, f"{folder}/payloads.prepared").drop("usable", "bar_interval", "tables")
    newest = everything.groupBy("symbol", "kind").agg(F.max("fetched_at").alias("fetched_at"))
    new = everything.join(newest, ["symbol", "kind", "fetched_at"], "left_semi")
    prepare(spark, new, store)
    before = spark_rows(jobs._scan_payloads(read_prepared(spark, store)).drop("n_fetches"))
    prepare(spark, everything, store)
    assert spark_rows(jobs._scan_payloads(read_prepared(spark, store)).drop("n_fetches")) == before


def test_pages_are_prepared_in_pieces():
    """400 made-up pages of 20 kB arrive in one batch; about 1 MB of them is parsed at a time."""
    body = "<table><tr><td>a</td></tr></table>" + " " * 20_000
    pieces = list(_with_tables([pa.RecordBatch.from_pydict({"payload_id": list(range(400)), "body": [body] * 400})]))
    assert max(p.num_rows for p in pieces) <= 54 and sum(p.num_rows for p in pieces) == 400
    assert all(tables[0]["cells"] == ["a"] for p in pieces for tables in p["tables"].to_pylist())
