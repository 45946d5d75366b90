"""Text and legacy feeds: quote history JSON, intraday offset feeds, exchange
directories and ISIN search responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerlake.functions.numbers import PLAIN_DECIMAL, plain_number
from tickerlake.sources.payloads import of_kind

LEGACY_QUOTE = ("array<struct<Symbol: string, Date: string, Close: string, Volume: string, "
                "Adj_Close: string>>")


def quote_history(payloads: DataFrame) -> DataFrame:
    """Adjusted close and volume from legacy responses; one quote object or a newest-first list.

    A lone object reads as a one-element list; a null result gives no rows.
    """
    quote = F.get_json_object(F.col("body"), "$.query.results.quote")
    df = of_kind(payloads, "legacy_quote").select(
        "payload_id", "symbol", F.from_json(quote, LEGACY_QUOTE).alias("q"))
    df = df.select("payload_id", "symbol", F.posexplode("q").alias("pos", "x"))
    return df.select(
        "payload_id", F.col("pos").cast("int").alias("pos"),
        F.coalesce(F.col("x.Symbol"), F.col("symbol")).alias("symbol"),
        F.try_to_date(F.col("x.Date"), "yyyy-M-d").alias("trade_date"),
        plain_number("x.Close").alias("close"), plain_number("x.Adj_Close").alias("adj_close"),
        plain_number("x.Volume").cast("long").alias("volume"))


FEED_HEADER_LINES = 7
DEFAULT_FEED_INTERVAL = 60
LAST_SECOND = 253402300799  # end of the year 9999


def offset_bars(payloads: DataFrame) -> DataFrame:
    """Bars of intraday text feeds: ``a<epoch>`` lines set an anchor, others are offsets.

    Seven header lines are skipped; the period comes from ``INTERVAL=n``.
    Lines with fewer than six fields, a non-numeric price or volume, or no
    anchor yet are dropped, as are times after the year 9999.  Times are UTC.
    """
    interval = F.coalesce(
        F.nullif(F.regexp_extract("body", r"(?m)^INTERVAL=([0-9]+)\r?$", 1), F.lit(""))
        .try_cast("long"), F.lit(DEFAULT_FEED_INTERVAL))
    lines = of_kind(payloads, "intraday_feed").select(
        "payload_id", "symbol", interval.alias("interval"),
        F.posexplode(F.split("body", "\n")).alias("i", "line"))
    lines = lines.select("payload_id", "symbol", "interval",
                         (F.col("i") + 1).cast("int").alias("line_no"),
                         F.split(F.regexp_replace("line", "\r$", ""), ",").alias("f"))
    lines = lines.filter(F.col("line_no") > FEED_HEADER_LINES)
    t = F.trim(F.get("f", 0))
    anchor = F.when(t.rlike("^a[0-9]+$"), F.substr(t, F.lit(2)).try_cast("long"))
    offset = F.when(t.rlike("^a[0-9]+$"), F.lit(0)).when(t.rlike("^[0-9]+$"), t.try_cast("long"))
    w = (Window.partitionBy("payload_id").orderBy("line_no")
         .rowsBetween(Window.unboundedPreceding, 0))
    lines = lines.withColumn("anchor", F.last(anchor, ignorenulls=True).over(w)) \
        .withColumn("k", offset)
    num = f"^{PLAIN_DECIMAL}$"
    seconds = F.expr("try_add(anchor, try_multiply(k, interval))")
    seconds = F.when(seconds.between(0, LAST_SECOND), seconds)
    ok = (F.size("f") >= 6) & seconds.isNotNull()
    for i in range(1, 6):
        ok = ok & F.trim(F.get("f", i)).rlike(num)
    return lines.filter(ok).select(
        "payload_id", "line_no", "symbol",
        F.timestamp_seconds(seconds).alias("ts"),
        *[F.trim(F.get("f", i)).cast("double").alias(n)
          for i, n in enumerate(("open", "high", "low", "close"), start=1)],
        F.trim(F.get("f", 5)).cast("double").cast("long").alias("volume"))


DIRECTORY_FOOTER = "File Creation Time"


def symbol_directory(payloads: DataFrame) -> DataFrame:
    """Symbols of pipe-delimited exchange directories, without header and footer."""
    lines = of_kind(payloads, "directory").select(
        "payload_id", F.posexplode(F.split("body", "\r\n|\n")).alias("i", "line"))
    lines = lines.select("payload_id", (F.col("i") + 1).cast("int").alias("line_no"),
                         F.regexp_replace("line", "\r$", "").alias("line"))
    lines = lines.filter(F.col("line") != "")
    lines = lines.withColumn("_first", F.min("line_no").over(Window.partitionBy("payload_id")))
    body = lines.filter((F.col("line_no") != F.col("_first"))
                        & ~F.col("line").startswith(DIRECTORY_FOOTER))
    f = F.split("line", r"\|")
    return body.select("payload_id", "line_no", F.get(f, 0).alias("symbol"),
                       F.get(f, 1).alias("security_name"),
                       F.coalesce(F.get(f, 6) == "Y", F.lit(False)).alias("etf"))


def isin_lookup(search: DataFrame) -> DataFrame:
    """ISIN per symbol from its search response (one response per symbol).

    The entry for the symbol wins; failing that the first entry with an empty
    symbol, provided the symbol occurs in the response.  Symbols containing
    ``-`` or ``^`` have none.
    """
    entries = F.filter(F.regexp_extract_all("body", F.lit('"([^"]*)"'), 1),
                       lambda e: e.contains("|"))
    own = F.filter(entries, lambda e: F.split_part(e, F.lit("|"), F.lit(1)) == F.col("symbol"))
    blank = F.filter(entries, lambda e: F.split_part(e, F.lit("|"), F.lit(1)) == "")

    def isin_of(arr):
        return F.split_part(F.get(arr, 0), F.lit("|"), F.lit(2))

    pick = (F.when(F.col("symbol").contains("-") | F.col("symbol").contains("^"), None)
            .when(F.size(own) > 0, isin_of(own))
            .when((F.size(blank) > 0) & (F.instr("body", F.col("symbol")) > 0), isin_of(blank)))
    return search.select("symbol", F.nullif(pick, F.lit("")).alias("isin"))
