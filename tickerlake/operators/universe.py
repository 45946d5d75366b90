"""Listings, universes and watch lists."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlake.functions.text import clean_symbol, exchange_symbol


def symbol_zones(listings: DataFrame) -> DataFrame:
    """One row per (trimmed, upper-cased) symbol with its lowest listed exchange zone."""
    return (listings.select(clean_symbol("symbol").alias("symbol"), "exchange_tz")
            .groupBy("symbol").agg(F.min("exchange_tz").alias("zone")))


def universe_members(listings: DataFrame) -> DataFrame:
    """One row per (universe, symbol): the lowest company name listed there."""
    return (listings.select("universe", clean_symbol("symbol").alias("symbol"),
                            "company_name")
            .groupBy("universe", "symbol").agg(F.min("company_name").alias("company_name")))


def merge_listings(listings: DataFrame) -> DataFrame:
    """Distinct (symbol, sector, industry) over all listings, values as stored."""
    return listings.select("symbol", "sector", "industry").distinct()


def symbol_classification(listings: DataFrame) -> DataFrame:
    """One row per trimmed symbol with its lowest (sector, industry) pair, NULLs last."""
    pairs = listings.select(F.trim("symbol").alias("symbol"), "sector", "industry")
    # A NULL sector sorts after every text; within a sector, so does a NULL industry.
    key = F.struct(F.col("sector").isNull().alias("s_null"), F.col("sector"),
                   F.col("industry").isNull().alias("i_null"), F.col("industry"))
    best = pairs.groupBy("symbol").agg(F.min(F.struct(key.alias("k"), "sector", "industry"))
                                       .alias("b"))
    return best.select("symbol", F.col("b.sector").alias("sector"),
                       F.col("b.industry").alias("industry"))


def exchange_symbols(listings: DataFrame) -> DataFrame:
    """Each distinct exchange code with its provider symbol."""
    return (listings.select("epic").distinct()
            .select("epic", exchange_symbol("epic").alias("provider_symbol")))


def universe_difference(listings: DataFrame, broad: str = "broad",
                        narrow: str = "narrow") -> DataFrame:
    """Provider symbols of the broad universe that are not in the narrow one."""
    def provider_symbols(name):
        return (listings.filter(F.col("universe") == name)
                .select(exchange_symbol("epic").alias("symbol")).distinct())

    return provider_symbols(broad).join(provider_symbols(narrow), "symbol", "left_anti")


def normalize_symbols(watchlists: DataFrame, listings: DataFrame) -> DataFrame:
    """Split typed watch lists into distinct upper-case symbols, flagged when listed."""
    pieces = watchlists.select(
        "watch_id", F.explode(F.split(F.upper(F.col("symbols_text")), r"[,\s]+")).alias("symbol"))
    pieces = pieces.filter(F.col("symbol") != "").distinct()
    known = listings.select(clean_symbol("symbol").alias("symbol")).distinct() \
        .withColumn("known", F.lit(True))
    return (pieces.join(known, "symbol", "left")
            .select("watch_id", "symbol", F.coalesce(F.col("known"), F.lit(False)).alias("known")))


def requested_symbols(watchlists: DataFrame) -> DataFrame:
    """The distinct upper-case symbols typed into any watch list."""
    pieces = F.explode(F.split(F.upper("symbols_text"), r"[,\s]+")).alias("symbol")
    return watchlists.select(pieces).filter(F.col("symbol") != "").distinct()
