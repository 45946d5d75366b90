"""Reading the stored tables.

Each table is a Parquet dataset named ``<name>.parquet`` under one folder.
Reading through :func:`read_table` keeps scans lazy so Catalyst can push
filters and column pruning into the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickerlake.session import ensure_utc

TABLES = ("bar_feed", "payloads", "listings", "watchlists", "session_hours")

# Declared types of listings kept as delimited files, symbol first.
LISTING_SCHEMA = ("symbol string, universe string, epic string, company_name string, "
                  "sector string, industry string, exchange_tz string, listed_since date")


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Lazily scan one stored table."""
    ensure_utc(spark)
    return spark.read.parquet(table_path(data_dir, name))


def read_delimited(spark: SparkSession, path: str, schema=None, sep: str = "\t",
                   header: bool = True) -> DataFrame:
    """Read universes, listings or snapshots stored as TSV or CSV with a header.

    Give a schema (a ``StructType`` or DDL string such as
    :data:`LISTING_SCHEMA`) for production reads; without one, every column
    is text.  Empty fields read as NULL, quoted or not, so an empty string
    written to a file comes back as NULL.  Fields must not hold line breaks: files are split across
    tasks by byte range, which a multi-line record would straddle.
    """
    reader = spark.read.option("sep", sep).option("header", header)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(path)
