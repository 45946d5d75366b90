"""Dates as saved documents write them, and the days they mean."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlake.functions.dates import written_date
from tickerlake.operators.pages import with_table_header
from tickerlake.sources.feeds import LEGACY_QUOTE
from tickerlake.sources.payloads import of_kind

# Expiry dates as text, so that they stay as written.
EXPIRATIONS = "optionChain STRUCT<result: ARRAY<STRUCT<expirationDates: ARRAY<STRING>>>>"
OPTION_TEXT = r"<option\b[^>]*>([^<]*)</option>"


def written_dates(payloads: DataFrame, holder_rows: DataFrame) -> DataFrame:
    """(kind, date_text) of every date in option, quote and holder documents.

    ``holder_rows`` are the table rows of the holders pages, whose dates
    stand under ``Date Reported``.
    """
    kind = F.col("kind")
    expiries = F.from_json("body", EXPIRATIONS)["optionChain"]["result"]["expirationDates"]
    quotes = F.from_json(F.get_json_object("body", "$.query.results.quote"), LEGACY_QUOTE)
    texts = (F.when(kind == "options", F.flatten(F.array_compact(expiries)))
             .when(kind == "legacy_quote", quotes["Date"])
             .otherwise(F.regexp_extract_all("body", F.lit(OPTION_TEXT), 1)))
    found = of_kind(payloads, "options", "legacy_quote", "options_page").select(
        "kind", F.explode(texts).alias("date_text"))
    column = F.array_position("header", "Date Reported")
    reported = with_table_header(holder_rows).filter(~F.col("is_header") & (column > 0)).select(
        "kind", F.get("cells", (column - 1).cast("int")).alias("date_text"))
    return found.unionByName(reported)


def normalize_dates(written: DataFrame) -> DataFrame:
    """Distinct date texts by kind with their day as date, ISO text and epoch seconds.

    Texts that name no day keep their row with NULLs; empty ones are left out.
    """
    seen = (written.select("kind", F.trim("date_text").alias("date_text"))
            .filter(F.col("date_text") != "").groupBy("kind", "date_text")
            .agg(F.count(F.lit(1)).alias("n_seen"))
            .withColumn("date", written_date("date_text")))
    return seen.select("kind", "date_text", "date", F.col("date").cast("string").alias("iso_text"),
                       (F.unix_date("date").cast("long") * 86400).alias("epoch_seconds"), "n_seen")
