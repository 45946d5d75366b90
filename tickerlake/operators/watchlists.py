"""How the symbols on users' watch lists did, and which of them move together."""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Executors get these helpers with the task itself, so they need not import this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

LEAST_BLOCKS = 8
RETURNS_PER_BLOCK = 8_000_000  # 64 MB
CORRELATIONS = "symbol_a string, symbol_b string, n_lists long, n_days long, correlation double"


def list_symbols() -> Column:
    """The distinct upper-case symbols of a watch list's text; none for a null text."""
    pieces = F.split(F.upper(F.coalesce("symbols_text", F.lit(""))), r"[,\s]+")
    return F.array_distinct(F.filter(pieces, lambda s: s != ""))


def returns_since(bars: DataFrame, dates: DataFrame) -> DataFrame:
    """Each symbol's return from its first bar after each date of ``dates`` (since) to its last bar.

    A bar answers for the calendar days from the bar before it up to the day before its own, so
    the search is an equality join on the date.
    """
    oldest = dates.agg(F.min("since")).first()[0]
    days = bars.groupBy("symbol", F.to_date("ts").alias("trade_date")).agg(
        F.min_by("adj_close", "ts").alias("first_price"), F.max_by("adj_close", "ts").alias("last_price"))
    order = Window.partitionBy("symbol").orderBy("trade_date")
    final = F.last("last_price").over(order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    start = F.greatest(F.coalesce(F.lag("trade_date").over(order), F.lit(oldest)), F.lit(oldest))
    spans = days.select("symbol", (final / F.col("first_price") - 1).alias("ret"), start.alias("start"),
                        F.date_sub("trade_date", 1).alias("end")).filter("start <= end")
    each_day = spans.select("symbol", "ret", F.explode(F.sequence("start", "end")).alias("since"))
    return each_day.join(dates.select("since").distinct(), "since", "left_semi")


def watchlist_performance(watchlists: DataFrame, bars: DataFrame) -> DataFrame:
    """Mean return of each watch list's symbols since it was made, beside that of all symbols."""
    lists = watchlists.select("watch_id", "owner", "created_at", F.to_date("created_at").alias("since"),
                              list_symbols().alias("symbols"))
    returns = returns_since(bars, lists)
    market = returns.groupBy("since").agg(F.avg("ret").alias("market_return"))
    own = (lists.select("watch_id", "since", F.explode("symbols").alias("symbol")).join(returns, ["since", "symbol"])
           .groupBy("watch_id").agg(F.count(F.lit(1)).alias("n_priced"), F.avg("ret").alias("mean_return")))
    return lists.join(own, "watch_id", "left").join(market, "since", "left").select(
        "watch_id", "owner", "created_at", F.size("symbols").cast("long").alias("n_symbols"),
        F.coalesce("n_priced", F.lit(0).cast("long")).alias("n_priced"), "mean_return", "market_return")


def watchlist_correlations(watchlists: DataFrame, returns: DataFrame) -> DataFrame:
    """Correlation of daily returns for every pair of symbols that shares a watch list.

    ``returns`` has one row per (symbol, trade_date).  Pairs are counted before they meet any
    price, so lists that repeat a pair cost no more than one.  Symbols are dealt into blocks, and
    each two blocks are a cell with the pairs between them.  A symbol's returns go once to each
    cell that has a pair of it, not once to each pair, and a cell's returns fit in memory.
    """
    lists = watchlists.select(F.array_sort(list_symbols()).alias("symbols"))
    pairs = (lists.select("symbols", F.posexplode("symbols").alias("place", "symbol_a"))
             .select("symbol_a", F.explode(F.slice("symbols", F.col("place") + 2, F.size("symbols"))).alias("symbol_b"))
             .groupBy("symbol_a", "symbol_b").agg(F.count(F.lit(1)).alias("n_lists")))
    series = (returns.filter(F.col("ret").isNotNull()).groupBy("symbol")
              .agg(F.array_sort(F.collect_list(F.struct("trade_date", "ret"))).alias("moves"))
              .select("symbol", F.transform("moves.trade_date", F.unix_date).alias("days"), F.col("moves.ret").alias("rets")))
    if series.sparkSession.sparkContext.getCheckpointDir():  # they are counted first, then used
        series = series.checkpoint()
    n_returns = series.agg(F.sum(F.size("days"))).first()[0] or 0
    n_blocks = max(LEAST_BLOCKS, -(-n_returns // RETURNS_PER_BLOCK))
    block = lambda c: F.pmod(F.xxhash64(c), F.lit(n_blocks))
    a, b = block("symbol_a"), block("symbol_b")
    pairs = pairs.withColumn("cell", F.least(a, b) * n_blocks + F.greatest(a, b))
    wanted = pairs.select("cell", F.explode(F.array("symbol_a", "symbol_b")).alias("symbol")).distinct()
    placed = wanted.join(series, "symbol").withColumnRenamed("symbol", "symbol_a")
    cells = placed.unionByName(pairs, allowMissingColumns=True).repartition("cell")
    # One whole number to sort by: cell by cell, returns before pairs.
    return (cells.withColumn("place", F.col("cell") * 2 + F.col("symbol_b").isNotNull().cast("int"))
            .sortWithinPartitions("place").mapInArrow(_correlated, CORRELATIONS))


def _correlated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Correlations cell by cell; the returns of a cell's symbols come before its pairs."""
    cell, parts, table = None, [], None
    for batch in batches:
        cells = batch["cell"].to_numpy()
        is_pair = batch["symbol_b"].is_valid().to_numpy(zero_copy_only=False)
        cuts = [0, *(np.flatnonzero((np.diff(cells) != 0) | (is_pair[1:] != is_pair[:-1])) + 1), batch.num_rows]
        for start, end in zip(cuts, cuts[1:]):
            if start == end:
                continue
            if cells[start] != cell:
                cell, parts, table = cells[start], [], None
            rows = batch.slice(start, end - start)
            if not is_pair[start]:
                parts.append(rows.select(["symbol_a", "days", "rets"]))
            elif parts or table:
                table, parts = table or _aligned(parts), []
                yield _pair_correlations(rows, *table)


def _aligned(parts: list[pa.RecordBatch]) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Symbols, their returns with a column per date, and which of these are known."""
    symbols = pa.concat_arrays([p["symbol_a"] for p in parts])
    dates = np.unique(np.concatenate([np.unique(p["days"].flatten().to_numpy()) for p in parts]))
    returns = np.zeros((len(symbols), len(dates)))
    known = np.zeros(returns.shape, bool)
    first = 0
    for p in parts:
        row = first + pc.list_parent_indices(p["days"]).to_numpy()
        column = np.searchsorted(dates, p["days"].flatten().to_numpy())
        returns[row, column] = p["rets"].flatten().to_numpy()
        known[row, column] = True
        first += p.num_rows
    return symbols, returns, known


def _pair_correlations(pairs: pa.RecordBatch, symbols: pa.Array, returns: np.ndarray,
                       known: np.ndarray) -> pa.RecordBatch:
    """Pearson correlation of each pair over the dates that both know, if there are two or more."""
    places = [pc.index_in(pairs[c], symbols) for c in ("symbol_a", "symbol_b")]
    pairs = pairs.append_column("a", places[0]).append_column("b", places[1])
    pairs = pairs.filter(pc.and_(places[0].is_valid(), places[1].is_valid()))
    a, b = pairs["a"].to_numpy(), pairs["b"].to_numpy()
    n_days, found = np.zeros(len(a), np.int64), np.full(len(a), np.nan)
    defined = np.zeros(len(a), bool)
    step = max(1, 250_000 // returns.shape[1])
    for start in range(0, len(a), step):
        now = slice(start, start + step)
        both = known[a[now]] & known[b[now]]
        n_days[now] = n = both.sum(axis=1)
        first = both.argmax(axis=1)[:, None]
        moved, apart = n > 1, []
        with np.errstate(all="ignore"):
            for side in (a[now], b[now]):
                values = returns[side]
                moved &= ((values != np.take_along_axis(values, first, 1)) & both).any(axis=1)
                mean = np.einsum("ij,ij->i", values, both) / n
                apart.append(np.where(both, values - mean[:, None], 0))
            spread = np.prod([np.sqrt(np.einsum("ij,ij->i", x, x)) for x in apart], axis=0)
            found[now] = np.fmax(-1, np.fmin(1, np.einsum("ij,ij->i", *apart) / spread))
        defined[now] = moved & (spread != 0)
    out = pa.RecordBatch.from_arrays(
        [pairs["symbol_a"], pairs["symbol_b"], pairs["n_lists"], pa.array(n_days), pa.array(found, mask=~defined)],
        ["symbol_a", "symbol_b", "n_lists", "n_days", "correlation"])
    return out.filter(pa.array(n_days >= 2))
