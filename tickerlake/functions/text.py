"""Symbol and label clean-up as Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_symbol(c) -> Column:
    """Listing symbols are compared trimmed and upper-cased."""
    return F.upper(F.trim(_col(c)))


def exchange_symbol(epic) -> Column:
    """Exchange code to provider symbol.

    ``AAA`` and ``AAA.`` give ``AAA.L``; ``AAA.B`` gives ``AAA-B.L``; parts
    after the second are ignored.
    """
    parts = F.split(_col(epic), r"\.")
    first = F.get(parts, 0)
    second = F.get(parts, 1)
    return (F.when(second.isNull() | (second == ""), F.concat(first, F.lit(".L")))
            .otherwise(F.concat(first, F.lit("-"), second, F.lit(".L"))))


def title_label(c) -> Column:
    """Readable title of a camel-case item name.

    A space goes between a lower-case letter and a following upper-case one;
    then each letter run is capitalised and the rest lower-cased, where any
    non-letter starts a new word: ``52WeekChange`` gives ``52Week Change``.
    """
    spaced = F.lower(F.regexp_replace(_col(c), "([a-z])([A-Z])", "$1 $2"))
    pieces = F.regexp_extract_all(spaced, F.lit("[^a-z]*[a-z]*"), 0)
    titled = F.transform(pieces, lambda p: F.concat(
        F.regexp_extract(p, "^[^a-z]*", 0), F.initcap(F.regexp_extract(p, "[a-z]*$", 0))))
    return F.array_join(titled, "")


def website_domain(url) -> Column:
    """Host of a URL without a leading ``www.``; empty text when there is none."""
    host = F.try_parse_url(_col(url), F.lit("HOST"))
    host = F.regexp_replace(host, r"^www\.", "")
    return F.coalesce(host, F.lit(""))
