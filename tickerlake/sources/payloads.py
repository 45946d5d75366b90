"""Saved provider responses.

The ``payloads`` table holds every response a collector saved: one row per
fetch with its symbol, kind, time and unchanged body.  Most jobs want the
newest response per symbol and kind; :func:`newest_payloads` finds it from
the narrow key columns first and only then brings in the bodies, so large
bodies are never shuffled to pick a winner.  The winning ids are found once,
kept in the checkpoint folder where the session has one, and broadcast to the body scan when there are at most
:data:`MAX_BROADCAST_IDS` of them (one per symbol, so they grow with the
universe, not with fetches); bodies are then read where they lie.  Beyond
that the join sort-merges and each candidate body is shuffled once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Most winning ids broadcast to the body scan (about 8 bytes each, 50 with
# symbol, kind and fetch count): a hash table of tens of megabytes at most.
MAX_BROADCAST_IDS = 1_000_000


def of_kind(payloads: DataFrame, *kinds: str) -> DataFrame:
    """Payloads of the given kinds (the filter is pushed into the scan)."""
    return payloads.filter(F.col("kind").isin(*kinds))


def newest_ids(payloads: DataFrame, keys=("symbol", "kind"), where: Column | None = None,
               with_count: bool = False) -> DataFrame:
    """Per key, the id of the payload with the greatest (fetched_at, payload_id)."""
    p = payloads
    for k in keys:
        p = p.filter(F.col(k).isNotNull())
    if where is not None:
        p = p.filter(where)
    aggs = [F.max(F.struct("fetched_at", "payload_id")).alias("_newest")]
    if with_count:
        aggs.append(F.count(F.lit(1)).alias("n_fetches"))
    out = p.groupBy(*keys).agg(*aggs)
    cols = [F.col(k) for k in keys] + [F.col("_newest.payload_id").alias("payload_id")]
    if with_count:
        cols.append("n_fetches")
    return out.select(*cols)


def _small_or_plain(ids: DataFrame) -> DataFrame:
    """``ids`` marked for broadcast when counted at most :data:`MAX_BROADCAST_IDS` rows.

    Counting them and using them would search the responses twice, so they
    are checkpointed in between.
    """
    if ids.sparkSession.sparkContext.getCheckpointDir():
        ids = ids.checkpoint()
    return F.broadcast(ids) if ids.count() <= MAX_BROADCAST_IDS else ids


def newest_payloads(payloads: DataFrame, kind: str, where: Column | None = None,
                    symbols: DataFrame | None = None) -> DataFrame:
    """Per symbol the newest payload of ``kind``, optionally among those matching ``where``.

    With ``symbols`` (a table with that column) only theirs are read.
    """
    p = of_kind(payloads, kind)
    ids = newest_ids(p, ("symbol",), where)
    if symbols is not None:
        ids = ids.join(symbols.select("symbol").distinct(), "symbol", "left_semi")
    ids = ids.select("payload_id")
    return p.join(_small_or_plain(ids), "payload_id", "left_semi")


def newest_document(payloads: DataFrame, kind: str) -> DataFrame:
    """The single newest payload of a whole-market ``kind`` (symbol may be NULL)."""
    p = of_kind(payloads, kind)
    ids = (p.agg(F.max(F.struct("fetched_at", "payload_id")).alias("_n"))
           .select(F.col("_n.payload_id").alias("payload_id")))
    # A global aggregate is one row, so broadcasting it is bounded.
    return p.join(F.broadcast(ids), "payload_id", "left_semi")


def scan_payloads(payloads: DataFrame) -> DataFrame:
    """Newest payload per (symbol, kind) with non-null symbol, and how many fetches there were."""
    ids = newest_ids(payloads, ("symbol", "kind"), with_count=True)
    bodies = payloads.select("payload_id", "fetched_at", "body")
    return (bodies.join(_small_or_plain(ids), "payload_id")
            .select("symbol", "kind", "payload_id", "fetched_at", "body", "n_fetches"))
