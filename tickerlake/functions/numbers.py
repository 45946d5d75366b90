"""Parsing display numbers and rounding prices, as native Column expressions.

Provider pages show numbers as text: ``1,234.5``, ``2.5B``, ``+12.5%``,
``N/A``.  These helpers validate the text with a pattern before casting, so
stray text such as ``5d`` or ``NaN`` becomes NULL instead of a number.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal: optional sign, digits with an optional fraction, or a bare fraction.
PLAIN_DECIMAL = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)"

# Magnitude suffixes of display numbers (case-sensitive) and their factors.
MAGNITUDE_FACTORS = {"k": 1e3, "M": 1e6, "B": 1e9, "T": 1e12}


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c) -> Column:
    """NaN becomes NULL; other values pass through."""
    c = _col(c)
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def is_missing(c) -> Column:
    """True when a double is NULL or NaN."""
    c = _col(c)
    return c.isNull() | F.isnan(c)


def plain_number(c) -> Column:
    """A plain decimal (optional sign, commas allowed) as a double, else NULL."""
    t = F.regexp_replace(F.trim(_col(c)), ",", "")
    return F.when(t.rlike(f"^{PLAIN_DECIMAL}$"), t.cast("double"))


def magnitude_number(c, percent: bool = True) -> Column:
    """Display text to a number: ``k M B T`` multiply, ``%`` divides by 100.

    Commas and surrounding spaces are removed; anything that is not a plain
    decimal followed by at most one of those suffixes gives NULL.  With
    ``percent=False`` a ``%`` suffix is not accepted.
    """
    t = F.regexp_replace(F.trim(_col(c)), ",", "")
    suffixes = "kMBT%" if percent else "kMBT"
    pattern = f"^({PLAIN_DECIMAL})([{suffixes}]?)$"
    number = F.regexp_extract(t, pattern, 1).cast("double")
    suffix = F.regexp_extract(t, pattern, 2)
    factor = F.lit(1.0)
    for s, f in MAGNITUDE_FACTORS.items():
        factor = F.when(suffix == s, F.lit(f)).otherwise(factor)
    value = F.when(suffix == "%", number / F.lit(100.0)).otherwise(number * factor)
    return F.when(t.rlike(pattern), value)


def percent_number(c, scale: str = "fraction") -> Column:
    """Percent text (``+12.5%``, ``-1,250%``) as a fraction or in points.

    The text must end in ``%`` after trimming; commas and a leading ``+`` are
    removed and the sign is kept.  Anything else gives NULL.
    """
    if scale not in ("fraction", "points"):
        raise ValueError("scale must be 'fraction' or 'points'")
    t = F.regexp_replace(F.trim(_col(c)), ",", "")
    pattern = f"^({PLAIN_DECIMAL})%$"
    body = F.regexp_extract(t, pattern, 1)
    body = F.regexp_replace(body, r"^\+", "")
    number = body.cast("double")
    value = number / F.lit(100.0) if scale == "fraction" else number
    return F.when(t.rlike(pattern), value)


def integer_number(c) -> Column:
    """Whole-number text with optional commas as a long, else NULL."""
    t = F.regexp_replace(F.trim(_col(c)), ",", "")
    return F.when(t.rlike(r"^[+-]?[0-9]+$"), t.try_cast("long"))


def round_half_even(x, digits) -> Column:
    """Round half to even at a per-row number of decimals.

    Computed as ``rint(x * 10^h) / 10^h`` in double precision, so 1.015 with
    two decimals gives 1.01 (the product is 101.49999...), matching NumPy.
    """
    x = _col(x)
    scale = F.pow(F.lit(10.0), _col(digits).cast("double"))
    return F.rint(x * scale) / scale
