"""Figures worked out from saved company pages: option sentiment, fund portfolios, trailing years."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def option_sentiment(contracts: DataFrame) -> DataFrame:
    """Put/call ratios and the price at which all options pay least, per symbol and expiry.

    ``contracts`` are the rows of :func:`tickerlake.sources.options.dated_option_chain`.  The
    newest response with contracts for an expiry counts.  One response bounds the arrays here, so
    payouts are summed directly at every strike; running sums would lose small payouts to rounding.
    """
    known = contracts.dropna(subset=["symbol", "expiration", "strike"])
    contract = F.struct("strike", "side", *[F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in ("volume", "open_interest")])
    chains = (known.groupBy("symbol", "expiration", "fetched_at", "payload_id")
              .agg(F.array_sort(F.collect_list(contract)).alias("chain"))
              .groupBy("symbol", "expiration").agg(F.max_by("chain", F.struct("fetched_at", "payload_id")).alias("chain")))

    def of_side(side: str) -> Column:
        return F.filter("chain", lambda c: c["side"] == side)

    def total(rows: Column, field: str) -> Column:
        return F.aggregate(rows, F.lit(0).cast("long"), lambda sum_, c: sum_ + c[field])

    def payout(price: Column) -> Column:
        def pays(c: Column) -> Column:
            gain = F.when(c["side"] == "call", price - c["strike"]).otherwise(c["strike"] - price)
            return c["open_interest"] * F.greatest(gain, F.lit(0.0))
        return F.aggregate("chain", F.lit(0.0), lambda sum_, c: sum_ + pays(c))

    payouts = F.transform(F.array_distinct("chain.strike"), lambda p: F.struct(p.alias("strike"), payout(p).alias("payout")))
    out = chains.withColumns({"calls": of_side("call"), "puts": of_side("put"),
                              "payouts": F.when(total(F.col("chain"), "open_interest") > 0, payouts)})
    out = out.withColumn("least", F.array_min("payouts.payout"))
    # Payouts within one part in a billion are equal; strikes are in ascending order.
    ties = F.filter("payouts", lambda p: p["payout"] <= F.col("least") * (1 + 1e-9))
    ratio = lambda field: F.try_divide(total(F.col("puts"), field).cast("double"), total(F.col("calls"), field))
    return out.select(
        "symbol", "expiration", F.size("calls").cast("long").alias("n_calls"), F.size("puts").cast("long").alias("n_puts"),
        ratio("volume").alias("volume_ratio"), ratio("open_interest").alias("interest_ratio"),
        F.get(ties, 0)["strike"].alias("max_pain"), F.col("least").alias("min_payout"))


def fund_portfolios(holders: DataFrame) -> DataFrame:
    """Every holder's positions across companies, with weight and rank by value.

    ``holders`` are the rows of :func:`tickerlake.operators.pages.holder_tables` for one page per
    symbol.  Where a page names a holder again, its latest and then greatest report counts.  A
    holder has at most one row per listed symbol, which bounds the ranking.
    """
    named = (holders.filter((F.col("holder_kind") != "major") & F.col("symbol").isNotNull())
             .withColumn("holder", F.upper(F.trim("holder"))).filter("holder != ''"))
    fields = ("date_reported", "value", "shares", "pct_out")
    held = named.groupBy("holder", "symbol").agg(F.max(F.struct(*fields)).alias("r")).select("holder", "symbol", "r.*")
    everything = Window.partitionBy("holder")
    by_value = everything.orderBy(F.col("value").desc_nulls_last())
    return held.select(
        "holder", "symbol", "shares", "value", "pct_out", "date_reported",
        F.try_divide("value", F.sum("value").over(everything)).alias("weight"),
        F.when(F.col("value").isNotNull(), F.rank().over(by_value)).alias("value_rank"),
        F.count(F.lit(1)).over(everything).alias("n_holdings"))


QUARTERLY_ITEMS = {  # column: statement and item
    "revenue": ("income", "totalRevenue"),
    "net_income": ("income", "netIncome"),
    "operating_cash": ("cashflow", "totalCashFromOperatingActivities"),
    "spending": ("cashflow", "capitalExpenditures"),
    "equity": ("balance", "totalStockholderEquity"),
    "debt": ("balance", "longTermDebt"),
}
YEAR_DAYS = 350  # quarters that end less than this before the newest belong to its year


def trailing_financials(statements: DataFrame) -> DataFrame:
    """Trailing-year revenue, profit and free cash flow per symbol, with three ratios.

    ``statements`` are the items of one page per symbol.  A year counts only with exactly four
    quarters that all have the value; a missing item affects only the columns that use it.
    """
    quarters = statements.filter((F.col("freq") == "quarterly") & F.col("symbol").isNotNull()).groupBy(
        "symbol", "statement", "period_end").agg(
        *[F.max(F.when((F.col("statement") == s) & (F.col("item") == item), F.col("value"))).alias(name)
          for name, (s, item) in QUARTERLY_ITEMS.items()])
    newest = F.max(F.when(F.col("statement") == "income", F.col("period_end"))).over(Window.partitionBy("symbol"))
    age = F.date_diff("newest", "period_end")
    year = quarters.withColumn("newest", newest).filter((age >= 0) & (age < YEAR_DAYS))

    def over_year(name: str) -> Column:
        in_statement = F.count(F.when(F.col("statement") == QUARTERLY_ITEMS[name][0], 1))
        return F.when((in_statement == 4) & (F.count(name) == 4), F.sum(name)).alias(name)

    def at_end(name: str) -> Column:
        return F.max(F.when(F.col("period_end") == F.col("newest"), F.col(name))).alias(name)

    sums = year.groupBy("symbol", F.col("newest").alias("period_end")).agg(
        *[over_year(c) for c in ("revenue", "net_income", "operating_cash", "spending")], at_end("equity"), at_end("debt"))
    return sums.select(
        "symbol", "period_end", "revenue", "net_income", (F.col("operating_cash") + F.col("spending")).alias("free_cash_flow"),
        F.try_divide("net_income", "revenue").alias("net_margin"),
        F.try_divide("net_income", "equity").alias("return_on_equity"),
        F.try_divide("debt", "equity").alias("debt_to_equity"))
