"""Weekday arithmetic and exchange-local time as Column expressions.

Weekdays are Monday to Friday with no holidays.  Counting is done against a
fixed Monday, so every date maps to a weekday index and back without loops.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A Monday used as the origin of the weekday index.
_ORIGIN_MONDAY = "1970-01-05"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _days_from_origin(d: Column) -> Column:
    return F.datediff(d, F.lit(_ORIGIN_MONDAY).cast("date"))


def weekdays_before(d) -> Column:
    """Number of weekdays in [origin, d): a monotone weekday index of a date."""
    days = _days_from_origin(_col(d))
    return F.floor(days / 7) * 5 + F.least(F.pmod(days, F.lit(7)), F.lit(5))


def roll_to_weekday(d) -> Column:
    """Saturday and Sunday roll forward to the next Monday."""
    d = _col(d)
    wd = F.weekday(d)  # 0 = Monday ... 6 = Sunday
    return F.when(wd == 5, F.date_add(d, 2)).when(wd == 6, F.date_add(d, 1)).otherwise(d)


def weekday_from_index(k) -> Column:
    """The weekday whose index (see :func:`weekdays_before`) is ``k``."""
    k = _col(k)
    offset = F.floor(k / 5) * 7 + F.pmod(k, F.lit(5))
    return F.date_add(F.lit(_ORIGIN_MONDAY).cast("date"), offset.cast("int"))


def business_days_ago(d, n: int) -> Column:
    """The weekday ``n`` weekdays before ``d`` (a weekend ``d`` first rolls to Monday)."""
    return weekday_from_index(weekdays_before(roll_to_weekday(d)) - F.lit(n))


def weekdays_between(start, end) -> Column:
    """Number of weekdays in the half-open range [start, end)."""
    return (weekdays_before(end) - weekdays_before(start)).cast("int")


MONTHS = ("january", "february", "march", "april", "may", "june", "july", "august", "september",
          "october", "november", "december")


def written_date(text) -> Column:
    """The day that a text means: epoch seconds, year-month-day, or English month day, year.

    NULL for any other text, for impossible dates and for years outside 1 to 9999.
    """
    t = _col(text)
    seconds = F.when(t.rlike("^-?[0-9]{1,12}$"), t.try_cast("long"))
    days = F.floor(seconds / 86400).cast("int")
    epoch = F.when(days.between(-719162, 2932896), F.date_add(F.lit("1970-01-01").cast("date"), days))

    def day(year, month, day_of_month):
        return F.concat_ws("-", F.lpad(year, 4, "0"), F.lpad(month, 2, "0"),
                           F.lpad(day_of_month, 2, "0")).try_cast("date")

    iso = r"^0*([0-9]{1,4})-0*([0-9]{1,2})-0*([0-9]{1,2})$"
    english = r"^([A-Za-z]+)\s+0*([0-9]{1,2})\s*,\s*0*([0-9]{1,4})$"
    word = F.lower(F.regexp_extract(t, english, 1))
    month = F.greatest(F.array_position(F.array(*map(F.lit, MONTHS)), word),
                       F.array_position(F.array(*[F.lit(m[:3]) for m in MONTHS]), word))
    found = (F.when(t.rlike(iso), day(*[F.regexp_extract(t, iso, k) for k in (1, 2, 3)]))
             .when(t.rlike(english), day(F.regexp_extract(t, english, 3), month.cast("string"),
                                         F.regexp_extract(t, english, 2)))
             .otherwise(epoch))
    return F.when(F.year(found) >= 1, found)


def local_time(ts, zone) -> Column:
    """Wall-clock time of a UTC instant in an IANA zone, as ``timestamp_ntz``.

    Requires a UTC session zone (see :mod:`tickerlake.session`).
    """
    return F.from_utc_timestamp(_col(ts), _col(zone)).cast("timestamp_ntz")


def local_minute(ts, zone) -> Column:
    """Minutes after local midnight of a UTC instant in an IANA zone."""
    lt = F.from_utc_timestamp(_col(ts), _col(zone))
    return F.hour(lt) * 60 + F.minute(lt)
