"""tickerlake: equity market data on Spark.

Turns tables of saved price feeds, provider responses (JSON, HTML and text),
exchange listings and watch lists into typed DataFrames, and runs the price
adjustment, resampling, screening and fundamentals jobs over all symbols at
once.  Every operator is a ``DataFrame -> DataFrame`` transform or a ``Column``
expression; the jobs in :mod:`tickerlake.plans.jobs` read a folder of Parquet
tables and return a DataFrame.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
