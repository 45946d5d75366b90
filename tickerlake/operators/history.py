"""Finished price history from chart responses, and bars joined to corporate actions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlake.functions.numbers import is_missing, round_half_even
from tickerlake.operators.bars import auto_adjust as _auto_adjust
from tickerlake.operators.bars import back_adjust as _back_adjust
from tickerlake.sources.chart import chart_bars, chart_rows

PRICES = ("open", "high", "low", "close", "adj_close")
DEFAULT_PRICE_HINT = 2


def last_in_array_order(bars: DataFrame) -> DataFrame:
    """One bar per (symbol, ts): the one at the greatest array position."""
    cols = [c for c in bars.columns if c not in ("symbol", "ts", "pos")]
    best = bars.groupBy("symbol", "ts").agg(F.max(F.struct("pos", *cols)).alias("_b"))
    return best.select("symbol", "ts", *[F.col(f"_b.{c}").alias(c) for c in cols])


def round_prices(bars: DataFrame) -> DataFrame:
    """Round each price half to even at the bar's own precision hint (2 when absent)."""
    h = F.coalesce(F.col("price_hint"), F.lit(DEFAULT_PRICE_HINT))
    out = bars
    for c in PRICES:
        if c in bars.columns:
            out = out.withColumn(c, round_half_even(c, h))
    return out


def actions_by_ts(decoded: DataFrame) -> DataFrame:
    """Dividend and split ratio per (symbol, ts); one row per dated action."""
    return chart_rows(decoded).filter(F.col("kind") != "bar").groupBy("symbol", "ts").agg(
        F.sum("dividend").alias("dividend"), F.max("split_ratio").alias("split_ratio"))


BAR_FIELDS = ("open", "high", "low", "close", "adj_close", "volume", "price_hint")


def has_all_prices() -> F.Column:
    """Whether open, high, low and close are all there."""
    good = F.lit(True)
    for c in ("open", "high", "low", "close"):
        good = good & ~is_missing(c)
    return good


def bars_and_actions_by_ts(decoded: DataFrame, whole_bars: bool = False) -> DataFrame:
    """Per (symbol, ts) present in any of bars, dividends and splits: the bar, the actions.

    ``bar`` is the bar at the greatest array position (NULL when the ts has
    none), with ``whole_bars`` among those that lack no price, ``dividend`` the sum of its dividends, ``split_ratio`` its split
    ratio and ``has_action`` whether a dividend or split is dated there.
    This is the full outer join of the three on the exact timestamp as one
    aggregation, so it shuffles once.
    """
    is_bar = F.col("kind") == "bar"
    counts = is_bar & has_all_prices() if whole_bars else is_bar
    return chart_rows(decoded).groupBy("symbol", "ts").agg(
        F.max(F.when(counts, F.struct("pos", *BAR_FIELDS))).alias("bar"),
        F.sum(F.when(F.col("kind") == "dividend", F.col("dividend"))).alias("dividend"),
        F.max(F.when(F.col("kind") == "split", F.col("split_ratio"))).alias("split_ratio"),
        F.max(~is_bar).alias("has_action"))


def _zero_if_null(c: str) -> F.Column:
    return F.coalesce(F.col(c), F.lit(0.0)).alias(c)


def bars_with_actions(decoded: DataFrame) -> DataFrame:
    """Full outer join of bars, dividends and splits on the exact timestamp.

    ``decoded`` holds one chart per symbol.  Missing actions become 0; an
    action without a bar gives a row with NULL prices.
    """
    out = bars_and_actions_by_ts(decoded)
    return out.select("symbol", "ts", *[F.col(f"bar.{c}").alias(c) for c in BAR_FIELDS[:-1]],
                      _zero_if_null("dividend"), _zero_if_null("split_ratio"))


def price_history(decoded: DataFrame, auto_adjust: bool = True,
                  actions: bool = True, back_adjust: bool = False,
                  rounding: bool = True) -> DataFrame:
    """Decoded, cleaned, adjusted and rounded bars, joined to actions.

    Missing volume is 0, bars with a missing price are dropped, and of those
    left repeated timestamps keep the last in array order.  With ``auto_adjust`` prices are
    scaled by close / adj_close, close becomes the adjusted close and the
    adj_close column is NULL.  Otherwise ``back_adjust`` scales open, high and
    low by adj_close / close and leaves the close raw.  Without ``rounding``
    prices keep all their decimals.
    """
    if actions:
        # Bars and actions come from one aggregation; a bar with a missing
        # price is dropped, leaving NULL prices where an action is dated.
        both = bars_and_actions_by_ts(decoded, whole_bars=True)
        good = F.col("bar").isNotNull()
        fields = {c: F.when(good, F.col(f"bar.{c}")) for c in BAR_FIELDS}
        fields["volume"] = F.when(good, F.coalesce("bar.volume", F.lit(0)).cast("long"))
        bars = both.filter(good | F.col("has_action")).select(
            "symbol", "ts", *[v.alias(c) for c, v in fields.items()],
            _zero_if_null("dividend"), _zero_if_null("split_ratio"))
    else:
        whole = chart_bars(decoded).drop("payload_id", "exchange_tz").filter(has_all_prices())
        bars = (last_in_array_order(whole)
                .withColumn("volume", F.coalesce("volume", F.lit(0)).cast("long"))
                .withColumns({"dividend": F.lit(None).cast("double"),
                              "split_ratio": F.lit(None).cast("double")}))
    if auto_adjust:
        bars = _auto_adjust(bars).withColumn("adj_close", F.lit(None).cast("double"))
    elif back_adjust:
        bars = _back_adjust(bars)
    if rounding:
        bars = round_prices(bars)
    return bars.select("symbol", "ts", "open", "high", "low", "close", "adj_close", "volume",
                       "dividend", "split_ratio")


def corporate_actions(decoded: DataFrame, which: str = "actions") -> DataFrame:
    """One row per dated action with a non-zero dividend, split, or either."""
    if which not in ("dividends", "splits", "actions"):
        raise ValueError("which must be 'dividends', 'splits' or 'actions'")
    acts = actions_by_ts(decoded).select(
        "symbol", "ts", F.coalesce("dividend", F.lit(0.0)).alias("dividend"),
        F.coalesce("split_ratio", F.lit(0.0)).alias("split_ratio"))
    has_div = F.col("dividend") != 0
    has_split = F.col("split_ratio") != 0
    keep = {"dividends": has_div, "splits": has_split, "actions": has_div | has_split}[which]
    return acts.filter(keep)
