"""The five moving-average and volume screens.

Features are computed on every bar with one window pass; a screen is a
filter on them.  Evaluating the latest bar of each symbol gives the daily
report; evaluating every bar gives a backtest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlake.operators.windows import by_symbol, last_bars, with_trailing_means

RULES = ("cross_above", "near_rising", "near_falling", "volume_spike", "volume_dry")


def screen_features(bars: DataFrame, n: int = 100, spike_k: int = 6,
                    dry_k: int = 20) -> DataFrame:
    """Every bar with c, ma, c_prev, ma_prev, trailing volume medians and an is_last flag."""
    spike = by_symbol().rowsBetween(-spike_k, -1)
    dry = by_symbol().rowsBetween(-dry_k, -1)
    means = with_trailing_means(bars, "adj_close", {"ma": (-(n - 1), 0), "ma_prev": (-n, -1)})
    return means.select(
        "symbol", "ts", "adj_close", "volume", "ma",
        F.lag("adj_close").over(by_symbol()).alias("adj_close_prev"), "ma_prev",
        F.percentile("volume", F.lit(0.5)).over(spike).alias("median_spike"),
        F.count("volume").over(spike).alias("n_spike"),
        F.percentile("volume", F.lit(0.5)).over(dry).alias("median_dry"),
        F.count("volume").over(dry).alias("n_dry"),
        F.lead("ts").over(by_symbol()).isNull().alias("is_last"))


def latest_features(bars: DataFrame, n: int = 100, spike_k: int = 6,
                    dry_k: int = 20) -> DataFrame:
    """:func:`screen_features` of each symbol's latest bar only.

    The latest bar's features look back at most ``max(n, spike_k, dry_k)``
    bars, so only each symbol's last bars that many plus one are kept first.
    """
    keep = max(n, spike_k, dry_k) + 1
    feats = screen_features(last_bars(bars, keep), n, spike_k, dry_k)
    return feats.filter(F.col("is_last"))


def rule_conditions(band: float = 0.02, spike_k: int = 6, factor: float = 3.0,
                    dry_k: int = 20, divisor: float = 3.0) -> dict[str, F.Column]:
    """Each rule as a boolean column over :func:`screen_features`."""
    c, ma = F.col("adj_close"), F.col("ma")
    c_prev, ma_prev = F.col("adj_close_prev"), F.col("ma_prev")
    near = (c != 0) & (F.try_divide(F.abs(c - ma), c) < F.lit(band))
    has_prev = ma_prev.isNotNull()
    return {
        "cross_above": (c > ma) & (c_prev < ma_prev),
        "near_rising": has_prev & near & (ma > ma_prev),
        "near_falling": has_prev & near & (ma <= ma_prev),
        "volume_spike": (F.col("n_spike") >= spike_k)
        & (F.col("volume") > F.lit(factor) * F.col("median_spike")),
        "volume_dry": (F.col("n_dry") >= dry_k)
        & (F.col("volume") < F.col("median_dry") / F.lit(divisor)),
    }


def latest_hits(features: DataFrame, **params) -> DataFrame:
    """One row per (symbol, rule) whose latest bar matches, with its features."""
    conds = rule_conditions(**params)
    matched = F.filter(F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name))
                                 for name, cond in conds.items()]),
                       lambda x: x.isNotNull())
    return (features.filter(F.col("is_last"))
            .withColumn("rule", F.explode(matched)))


def screen(features: DataFrame, rule: str, **params) -> DataFrame:
    """Symbols whose latest bar matches one rule."""
    cond = rule_conditions(**params)[rule]
    return features.filter(F.col("is_last") & F.coalesce(cond, F.lit(False)))


def backtest_counts(features: DataFrame, **params) -> DataFrame:
    """Hits per (trade_date, rule) when every bar is tested as the latest one."""
    conds = rule_conditions(**params)
    matched = F.filter(F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name))
                                 for name, cond in conds.items()]),
                       lambda x: x.isNotNull())
    hits = features.select("symbol", F.to_date("ts").alias("trade_date"),
                           F.explode(matched).alias("rule"))
    return hits.groupBy("trade_date", "rule").agg(
        F.count(F.lit(1)).alias("n_hits"), F.min("symbol").alias("first_symbol"))
