"""Sums of prices that do not depend on the order in which they are added.

A price is a decimal number, though it is stored as a double.  Below 1e15 and with up to 18 places
it becomes that decimal again, and decimals add exactly, so their totals can be kept as
running sums, merged and subtracted without rounding.  The rest, which hardly any price needs, are
carried along as they are and added in the order of their size.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

LIMIT = 1e15
DECIMAL = "decimal(38,18)"
#: What is summed of each value, and the type of its total.
SUMMED = {"total": DECIMAL, "n_exact": "bigint", "n": "bigint"}


def addends(c: str) -> Column:
    """A value as a decimal, its count (0 for NULL, NaN and infinity), and itself where no decimal equals it."""
    x = F.col(c)
    counts = x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    exact = F.when(counts & (F.abs(x) < LIMIT), x.try_cast(DECIMAL))
    fits = F.coalesce(exact.cast("double") == x, F.lit(False))
    return F.struct(F.when(fits, exact).otherwise(F.lit(0).cast(DECIMAL)).alias("total"),
                    fits.cast("bigint").alias("n_exact"), counts.cast("bigint").alias("n"),
                    F.when(counts & ~fits, x).alias("other"))


def exact_mean(sums: Mapping[str, Column], others: Column) -> Column:
    """The mean of the values behind the summed :func:`addends` and the array ``others``; NULL without values."""
    total, n = sums["total"].cast("double"), sums["n"].cast("double")
    ordered = F.array_sort(others)
    add = lambda start, values: F.aggregate(values, start, lambda a, x: a + x)
    # Each value is divided first, so that no sum overflows; what that rounds is put right after.
    rough = add(total / n, F.transform(ordered, lambda x: x / n))
    left = add(total - sums["n_exact"] * rough, F.transform(ordered, lambda x: x - rough))
    return F.when(sums["n"] > 0, F.when(sums["n"] == sums["n_exact"], total / n).otherwise(rough + left / n))
