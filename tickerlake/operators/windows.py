"""Per-symbol window features over daily bars.

Frames count rows (bars), not calendar days.  All features use one window
partitioning (symbol, ordered by ts), so Spark evaluates them with a single
sort per partition and no extra shuffle.

Trailing means come from running exact sums: the sum over rows [i+lo, i+hi]
is S(i+hi) - S(i+lo-1), where S is the running sum.  This equals the frame's
own sum, and it costs one pass per row instead of one pass over the frame
per row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerlake.functions.exact_sums import SUMMED, addends
from tickerlake.functions.exact_sums import exact_mean as _mean


def by_symbol():
    """Each symbol's bars in time order."""
    return Window.partitionBy("symbol").orderBy("ts")


def with_trailing_means(bars: DataFrame, c: str, frames: dict[str, tuple[int, int]]) -> DataFrame:
    """Add, per name, the exact mean of ``c`` over rows [lo, hi] before each row (hi <= 0).

    NULL, NaN and infinite values do not count, and a frame without values
    gives NULL.  Values of any size count, and the order in which they are
    stored does not matter, so strict comparisons against a mean are stable.
    """
    w = by_symbol()
    run = w.rowsBetween(Window.unboundedPreceding, 0)
    df = bars.withColumn("_x", addends(c))
    df = df.withColumn("_run", F.struct(*[F.sum(f"_x.{p}").over(run).cast(t).alias(p) for p, t in SUMMED.items()]))
    # Values too large or fine for such decimals, each with its place among the counted ones.
    other = F.when(F.col("_x.other").isNotNull(), F.struct(F.col("_run.n").alias("at"), F.col("_x.other").alias("x")))
    df = df.withColumn("_others", F.collect_list(other).over(run))
    zero = F.struct(*[F.lit(0).cast(t).alias(p) for p, t in SUMMED.items()])

    def at(back: int) -> F.Column:
        return F.col("_run") if back == 0 else F.coalesce(F.lag("_run", back).over(w), zero)

    df = df.withColumns({f"_{name}_{end}": at(back) for name, (lo, hi) in frames.items()
                         for end, back in (("to", -hi), ("from", 1 - lo))})
    means = {}
    for name in frames:
        to, start = F.col(f"_{name}_to"), F.col(f"_{name}_from")
        total = {p: to[p] - start[p] for p in SUMMED}
        others = F.transform(F.filter("_others", lambda o: (o["at"] > start["n"]) & (o["at"] <= to["n"])),
                             lambda o: o["x"])
        means[name] = _mean(total, others)
    return df.withColumns(means).select(*bars.columns, *frames)


def last_bars(bars: DataFrame, k: int) -> DataFrame:
    """Each symbol's last ``k`` bars (all of them when it has fewer).

    Counted from the end with the ascending order the features use, so the
    sort is shared and the features that follow need no new one.
    """
    w = by_symbol()
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return (bars.withColumns({"_n": F.count(F.lit(1)).over(whole), "_rn": F.row_number().over(w)})
            .filter(F.col("_n") - F.col("_rn") < k).drop("_n", "_rn"))


def moving_average(bars: DataFrame, n: int = 100) -> DataFrame:
    """adj_close, its n-bar mean ending at each bar, and both one bar earlier."""
    out = with_trailing_means(bars, "adj_close", {"ma": (-(n - 1), 0), "ma_prev": (-n, -1)})
    return out.select("symbol", "ts", "adj_close", "ma",
                      F.lag("adj_close").over(by_symbol()).alias("adj_close_prev"), "ma_prev")


def trailing_median(c: str, k: int) -> F.Column:
    """Exact median of the k values before each row (fewer at the start)."""
    return F.percentile(F.col(c), F.lit(0.5)).over(by_symbol().rowsBetween(-k, -1))


def trailing_volume_median(bars: DataFrame) -> DataFrame:
    """Exact medians of the previous 6 and 20 volumes, and how many earlier bars count."""
    return bars.select(
        "symbol", "ts", "volume",
        trailing_median("volume", 6).alias("median_6"),
        trailing_median("volume", 20).alias("median_20"),
        F.count("volume").over(by_symbol().rowsBetween(-20, -1)).cast("int").alias("n_prev"))
