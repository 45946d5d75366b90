"""The stored bars table: validate the feed, quarantine bad rows, and upsert the rest.

Layout under the store folder::

    bars/interval=<i>/month=<yyyymm>/c=<n>/part-*.parquet   rows of one partition
    quarantine/c=<n>/part-*.parquet                          bad rows of one merge
    numbers/<n>                                              number n is taken by a merge
    commits/<k>                                              k-th finished merge: its number

A merge touches only the (interval, month) partitions its batch has rows
in.  For each, it reads the partition's newest committed copy, combines it
with the batch, keeps one row per (symbol, interval, ts) and writes a new
copy under a new number ``n``, which counts once the log of commits names
it.  Readers take every partition from its newest committed copy, so
they never see a half-written merge, and a crashed merge is simply redone
under a new number (numbers are never reused, so its leftovers are never
mixed in).  Merges may run at the same time: one that finds a new commit in
the log when it wants to add its own starts again from the new state, so no
merge undoes another.  The cost of a merge grows with the months it touches, not with
the table.

The row kept per key is the greatest in one fixed order (see
:func:`tickerlake.operators.bars.latest_revision`), so merging the same
feed again, or in any split into batches in any order, gives the same table.
Superseded copies are kept; removing them is a retention decision for the
table's owner.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickerlake.functions.numbers import is_missing
from tickerlake.operators.bars import BAR_KEY, latest_revision
from tickerlake.plans.commit_log import append, entries
from tickerlake.plans.sinks import _fs_path, create_once, path_exists

BAR_COLUMNS = ("symbol", "interval", "ts", "open", "high", "low", "close", "adj_close", "volume",
               "fetched_at", "source")
PARTITION = ("interval", "month")
# Of revisions fetched at the same time, the store keeps the greatest in this order.
STORED_ORDER = ("fetched_at", "source", "open", "high", "low", "close", "adj_close", "volume")
_COPY = re.compile(r"/interval=([^/]+)/month=(\d+)/c=(\d+)$")


def month_key(ts) -> F.Column:
    """The partition month of a bar start, as the integer yyyymm of its UTC date."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return (F.year(ts) * 100 + F.month(ts)).cast("int")


def validate_bars(feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the feed into good rows (NULL volume as 0) and bad rows with a reason."""
    missing = None
    for c in ("open", "high", "low", "close"):
        m = is_missing(c)
        missing = m if missing is None else missing | m
    reason = (F.when(missing, "missing_price")
              .when(F.col("low") > F.col("high"), "low_above_high")
              .when(F.col("volume") < 0, "negative_volume"))
    tagged = feed.select(*BAR_COLUMNS).withColumn("reason", reason)
    good = (tagged.filter(F.col("reason").isNull()).drop("reason")
            .withColumn("volume", F.coalesce(F.col("volume"), F.lit(0)).cast("long")))
    bad = tagged.filter(F.col("reason").isNotNull())
    return good, bad


def _glob(spark: SparkSession, pattern: str) -> list[str]:
    fs, p = _fs_path(spark, pattern)
    found = fs.globStatus(p)
    return [] if found is None else [s.getPath().toString() for s in found]


def _numbers(log: dict[int, str]) -> set[int]:
    """Numbers of finished merges; an entry without text stands for its own number."""
    return {int(text or k) for k, text in log.items()}


def _committed(spark: SparkSession, store: str) -> set[int]:
    return _numbers(entries(spark, f"{store}/commits"))


def _new_number(spark: SparkSession, store: str) -> int:
    """A number above all in use, finished or not, that no other merge can take."""
    used = _committed(spark, store)
    for pattern in ("bars/interval=*/month=*/c=*", "quarantine/c=*", "numbers/*"):
        # The whole name counts: another merge's draft may end in digits as well.
        found = [re.search(r"/(?:c=)?(\d+)$", p) for p in _glob(spark, f"{store}/{pattern}")]
        used |= {int(m.group(1)) for m in found if m}
    n = max(used, default=0) + 1
    while not create_once(spark, f"{store}/numbers/{n}"):
        n += 1
    return n


def live_copies(spark: SparkSession, store: str, version: int | None = None,
                done: set[int] | None = None) -> dict[tuple[str, int], str]:
    """Path of the newest committed copy of each (interval, month) partition.

    With ``version``, only merges up to that number count, which gives the
    table as it was after that merge.  One glob over partition folders,
    whose number grows with intervals, months and merges, not with rows.
    """
    done = _committed(spark, store) if done is None else done
    if version is not None:
        done = {n for n in done if n <= version}
    best: dict[tuple[str, int], tuple[int, str]] = {}
    for p in _glob(spark, f"{store}/bars/interval=*/month=*/c=*"):
        m = _COPY.search(p)
        if m is None or int(m.group(3)) not in done:
            continue
        key, n = (m.group(1), int(m.group(2))), int(m.group(3))
        if key not in best or n > best[key][0]:
            best[key] = (n, p)
    return {k: v[1] for k, v in best.items()}


def current_version(spark: SparkSession, store: str) -> int | None:
    """Number of the newest finished merge (None for an empty store)."""
    done = _committed(spark, store.rstrip("/"))
    return max(done) if done else None


# Stored copies are read with declared types, partition columns included:
# inferred from folder names, ``interval=1d`` alone would read as a number.
STORE_SCHEMA = ("symbol string, ts timestamp, open double, high double, low double, "
                "close double, adj_close double, volume bigint, fetched_at timestamp, "
                "source string, interval string, month int, c int")


def _read_copies(spark: SparkSession, store: str, paths: list[str]) -> DataFrame:
    fs, base = _fs_path(spark, f"{store}/bars")
    return (spark.read.schema(STORE_SCHEMA)
            .option("basePath", fs.makeQualified(base).toString()).parquet(*paths)
            .select(*BAR_COLUMNS, "month"))


def read_bars(spark: SparkSession, store: str, version: int | None = None) -> DataFrame | None:
    """The stored bars table after the newest finished merge, or after merge ``version``.

    None when no merge (up to ``version``) has finished.
    """
    store = store.rstrip("/")
    paths = sorted(live_copies(spark, store, version).values())
    if not paths:
        return None
    return _read_copies(spark, store, paths).select(*BAR_COLUMNS)


def read_quarantine(spark: SparkSession, store: str) -> DataFrame | None:
    """Bad rows of every finished merge, each once, with their reason."""
    store = store.rstrip("/")
    paths = [f"{store}/quarantine/c={n:06d}" for n in sorted(_committed(spark, store))]
    paths = [p for p in paths if path_exists(spark, p)]
    if not paths:
        return None
    return spark.read.parquet(*paths).distinct()


def _partition_rows(spark: SparkSession, store: str, good: DataFrame,
                    live: dict[tuple[str, int], str]) -> dict[tuple[str, int], int]:
    """Rows per touched (interval, month): the batch's plus its stored copy's.

    Both are small aggregates brought to the driver, one row per partition;
    counting the stored copies reads only Parquet footers.
    """
    rows = {(r["interval"], r["month"]): r["count"]
            for r in good.groupBy(*PARTITION).count().collect()}
    old = [live[k] for k in sorted(rows) if k in live]
    if old:
        for r in _read_copies(spark, store, old).groupBy(*PARTITION).count().collect():
            rows[(r["interval"], r["month"])] += r["count"]
    return rows


def merge_feed(spark: SparkSession, store: str, feed: DataFrame,
               rows_per_file: int = 2_000_000) -> int:
    """Merge one batch of the feed into the store; returns the number of the merge.

    The newest row per key wins by (fetched_at, source, then prices), so a
    stored row is replaced only by a later revision.  The batch's partitions
    (a short list of interval and month pairs) are found first; only their
    stored copies are read and rewritten, each as files of about
    ``rows_per_file`` rows.
    """
    store = store.rstrip("/")
    good, bad = validate_bars(feed)
    good = good.withColumn("month", month_key("ts"))
    while True:
        log = entries(spark, f"{store}/commits")
        n = _new_number(spark, store)
        _write_merge(spark, store, good, live_copies(spark, store, done=_numbers(log)), n, rows_per_file)
        bad.distinct().write.parquet(f"{store}/quarantine/c={n:06d}")
        if append(spark, f"{store}/commits", log, str(n)):
            return n


def _write_merge(spark: SparkSession, store: str, good: DataFrame, live: dict[tuple[str, int], str],
                 n: int, rows_per_file: int) -> None:
    """Write merge ``n``: the batch's good rows combined with the stored copies they touch."""
    sizes = _partition_rows(spark, store, good, live)
    old = [live[k] for k in sorted(sizes) if k in live]
    rows = good if not old else _read_copies(spark, store, old).unionByName(good)
    # Each partition is cut into buckets of symbols sized to its row count.
    # The bucket table has one row per touched partition (built on the
    # driver from the list above), so broadcasting it is bounded.
    buckets = spark.createDataFrame(
        [(i, m, max(1, -(-count // rows_per_file))) for (i, m), count in sorted(sizes.items())],
        "interval string, month int, n_buckets int")
    rows = (rows.join(F.broadcast(buckets), list(PARTITION))
            .withColumn("bucket", F.pmod(F.xxhash64("symbol"), F.col("n_buckets")))
            .drop("n_buckets"))
    # One shuffle on (interval, month, bucket) serves the revision pick (its
    # key holds all three) and puts each bucket in one task, so a partition
    # gets one file per bucket, not one per task.  A symbol has at most one
    # bar per start and interval, so a hot symbol's share of a bucket is
    # bounded by the bar starts in a month.
    merged = latest_revision(rows.repartition("interval", "month", "bucket"),
                             (*BAR_KEY, "month", "bucket"), STORED_ORDER).drop("bucket")
    # All folders c=<n> are new, so overwriting touches no other.  Unlike appending, it gives
    # each merge a staging folder of its own.
    (merged.withColumn("c", F.lit(n)).sortWithinPartitions("interval", "month", "symbol", "ts")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("interval", "month", "c").parquet(f"{store}/bars"))


def bar_history(feed: DataFrame) -> DataFrame:
    """Every state of every stored bar if the feed is merged once per UTC date of arrival.

    `version_from` numbers the merge that stored a state, `version_to` the one that replaced it
    (NULL while it stands).  Later merges hold later fetches, so the best row of each date is a
    state, and merging a date again adds none.  Rows are shuffled once, on the bar's key.
    """
    merged_on = F.to_date("fetched_at").alias("merged_on")
    # One row per arrival date, so numbering them in one task is bounded by the calendar.
    merges = feed.select(merged_on).distinct().withColumn(
        "version_from", F.row_number().over(Window.orderBy("merged_on")))
    good, _ = validate_bars(feed)
    states = latest_revision(good.select("*", merged_on).repartition(*BAR_KEY), (*BAR_KEY, "merged_on"),
                             STORED_ORDER)
    follows = F.lead("merged_on").over(Window.partitionBy(*BAR_KEY).orderBy("merged_on"))
    states = states.withColumn("replaced_on", follows).join(merges, "merged_on")
    ends = merges.select(F.col("merged_on").alias("replaced_on"), F.col("version_from").alias("version_to"))
    return states.join(ends, "replaced_on", "left").select(
        *BAR_KEY, "version_from", "version_to", "merged_on", *[c for c in BAR_COLUMNS if c not in BAR_KEY])


def bars_as_of(history: DataFrame, version: int) -> DataFrame:
    """The stored table as it was after merge `version`: one row per bar."""
    stands = F.col("version_to").isNull() | (F.col("version_to") > version)
    return history.filter((F.col("version_from") <= version) & stands).select(*BAR_COLUMNS)
