"""Returns over the daily history: what followed each screen hit, and each symbol's risk.

Both start from the bars that the bar store would keep, hashed on symbol once, so the revision
pick and every per-symbol window share a shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerlake.operators.bars import latest_revision
from tickerlake.operators.screens import rule_conditions, screen_features
from tickerlake.operators.windows import by_symbol
from tickerlake.plans.bar_store import STORED_ORDER, validate_bars


def priced_daily_bars(bar_feed: DataFrame) -> DataFrame:
    """Valid daily bars, one per (symbol, ts), with a finite adjusted close above 0."""
    good, _ = validate_bars(bar_feed.filter(F.col("interval") == "1d"))
    bars = latest_revision(good.drop("interval").repartition("symbol"), ("symbol", "ts"), STORED_ORDER)
    # NaN sorts above infinity, so the upper bound leaves it out too.
    return bars.filter((F.col("adj_close") > 0) & (F.col("adj_close") < float("inf")))


def grouped_median(rows: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Exact median of `value` per group, for a few groups of any size.

    Values are counted by their rounding to four decimals, which shows where the middle lies.
    Only the values in those steps are then ranked, so no task sees a whole group.  `rows` is
    read twice.
    """
    step = F.rint(F.col(value) * 10_000)
    order = Window.partitionBy(*keys).orderBy("step")
    steps = rows.groupBy(*keys, step.alias("step")).agg(F.count(F.lit(1)).alias("n"))
    steps = steps.withColumns({"upto": F.sum("n").over(order.rowsBetween(Window.unboundedPreceding, 0)),
                               "total": F.sum("n").over(Window.partitionBy(*keys))})
    low, high = F.floor((F.col("total") + 1) / 2), F.floor(F.col("total") / 2) + 1
    middle = steps.filter((F.col("upto") >= low) & (F.col("upto") - F.col("n") < high)).select(
        *keys, "step", "total", (F.col("upto") - F.col("n")).alias("before"))
    near = (rows.withColumn("step", step).join(middle, [*keys, "step"])
            .groupBy(*keys, "step", "total", "before", value).agg(F.count(F.lit(1)).alias("n")))
    within = Window.partitionBy(*keys, "step").orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    near = near.withColumn("upto", F.col("before") + F.sum("n").over(within))
    first = F.min(F.when(F.col("upto") >= low, F.col(value)))
    second = F.min(F.when(F.col("upto") >= high, F.col(value)))
    return near.groupBy(*keys).agg(((first + second) / 2).alias("median"))


def screen_performance(bars: DataFrame, horizons=(5, 20)) -> DataFrame:
    """Returns some bars after every historical hit of each screen rule, and after any bar.

    The rule `all` takes every bar.  A hit counts for a horizon if its symbol has that many
    later bars.  The returns are checkpointed, as the exact median reads them again.
    """
    hits = [F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in rule_conditions().items()]
    later = [F.struct(F.lit(h).alias("horizon"), F.lead("adj_close", h).over(by_symbol()).alias("price"))
             for h in horizons]
    rows = screen_features(bars).select(
        "adj_close", F.array_compact(F.array(F.lit("all"), *hits)).alias("rules"), F.array(*later).alias("later"))
    rows = rows.select("adj_close", "rules", F.explode("later").alias("later")).filter("later.price is not null")
    returns = rows.select(F.explode("rules").alias("rule"), "later.horizon",
                          (F.col("later.price") / F.col("adj_close") - 1).alias("ret")).checkpoint()
    keys = ["rule", "horizon"]
    summary = returns.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_hits"), F.avg("ret").alias("mean_return"),
        F.avg((F.col("ret") > 0).cast("double")).alias("win_rate"))
    return summary.join(grouped_median(returns, keys, "ret"), keys).select(
        *keys, "n_hits", "mean_return", F.col("median").alias("median_return"), "win_rate")


def daily_prices(bars: DataFrame) -> DataFrame:
    """One price per symbol and UTC date, that of the date's last bar."""
    return bars.groupBy("symbol", F.to_date("ts").alias("trade_date")).agg(F.max_by("adj_close", "ts").alias("price"))


def daily_returns(bars: DataFrame) -> DataFrame:
    """Daily prices with their return since the symbol's previous date; the first has none."""
    before = F.lag("price").over(Window.partitionBy("symbol").orderBy("trade_date"))
    return daily_prices(bars).withColumn("ret", F.col("price") / before - 1)


def risk_report(bars: DataFrame) -> DataFrame:
    """Volatility, market beta and deepest fall of each symbol; the last bar of a UTC date counts.

    The market's return on a date is the plain mean over all symbols.  Figures that need two
    returns, or a market that moved, are NULL without them.
    """
    order = Window.partitionBy("symbol").orderBy("trade_date")
    peak = F.max("price").over(order.rowsBetween(Window.unboundedPreceding, 0))
    days = daily_returns(bars).select("symbol", "trade_date", "ret", (F.col("price") / peak - 1).alias("fall"))
    market = days.groupBy("trade_date").agg(F.avg("ret").alias("market"))
    both = days.join(market, "trade_date").withColumn("market", F.when(F.col("ret").isNotNull(), F.col("market")))
    spread = F.var_samp("market")
    enough = F.count("ret") >= 2
    return both.groupBy("symbol").agg(
        F.count("ret").alias("n_returns"), F.when(enough, F.stddev_samp("ret")).alias("volatility"),
        F.when(enough & (spread > 0), F.try_divide(F.covar_samp("ret", "market"), spread)).alias("beta"),
        F.min("fall").alias("max_drawdown"))


def rating_outcomes(changes: DataFrame, bars: DataFrame, horizons=(5, 20)) -> DataFrame:
    """Mean return after each firm's rating changes, also less that of all symbols meanwhile.

    A change enters at its symbol's first bar dated after it.  Bars and changes of a symbol are
    read once together from the newest back, so each change finds its bar without a range join.
    """
    order = Window.partitionBy("symbol").orderBy("trade_date")
    later = F.array(*[F.struct(F.lit(h).alias("horizon"), (F.lead("price", h).over(order) / F.col("price") - 1).alias("ret"))
                      for h in horizons])
    priced = daily_prices(bars).select("symbol", "trade_date", later.alias("later"))
    market = (priced.select("trade_date", F.explode("later").alias("r")).filter("r.ret is not null")
              .groupBy("trade_date", "r.horizon").agg(F.avg("r.ret").alias("market")))
    distinct = changes.filter("graded_at is not null").select(
        "symbol", "graded_at", "firm", "to_grade", "from_grade", "action").distinct()
    graded = distinct.select("symbol", F.to_date("graded_at").alias("day"), F.struct("firm", "action").alias("call"))
    entries = priced.select("symbol", F.col("trade_date").alias("day"), F.struct("trade_date", "later").alias("entry"))
    # On the day itself the change comes first, so it does not see that day's bar.
    back = Window.partitionBy("symbol").orderBy(F.desc("day"), F.col("entry").isNotNull())
    next_bar = F.last("entry", ignorenulls=True).over(back.rowsBetween(Window.unboundedPreceding, 0))
    entered = (graded.unionByName(entries, allowMissingColumns=True).withColumn("next", next_bar)
               .filter("call is not null and next is not null")
               .select("call.firm", "call.action", "next.trade_date", F.explode("next.later").alias("r"))
               .select("firm", "action", "trade_date", "r.horizon", "r.ret").filter("ret is not null"))
    return entered.join(market, ["trade_date", "horizon"]).groupBy("firm", "action", "horizon").agg(
        F.count(F.lit(1)).alias("n_changes"), F.avg("ret").alias("mean_return"),
        F.avg(F.col("ret") - F.col("market")).alias("mean_excess"))
