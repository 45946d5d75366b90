"""Company data from the quote pages' embedded state: statements, earnings,
sustainability, calendar, analyst ratings and the merged profile.

Most operators take the rows of :func:`tickerlake.sources.embedded.quote_modules`,
each module's JSON text with wrapped numbers, and read the fields they need as
VARIANT.  :func:`company_info` takes unwrapped entries.  Everything here is native.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerlake.functions.json import unwrap_raw, variant_number, variant_text
from tickerlake.functions.text import title_label

# Statement modules: module name -> (statement, frequency, array holding the records).
STATEMENT_MODULES = {
    "incomeStatementHistory": ("income", "yearly", "incomeStatementHistory"),
    "incomeStatementHistoryQuarterly": ("income", "quarterly", "incomeStatementHistory"),
    "balanceSheetHistory": ("balance", "yearly", "balanceSheetStatements"),
    "balanceSheetHistoryQuarterly": ("balance", "quarterly", "balanceSheetStatements"),
    "cashflowStatementHistory": ("cashflow", "yearly", "cashflowStatements"),
    "cashflowStatementHistoryQuarterly": ("cashflow", "quarterly", "cashflowStatements"),
}
RECORD_ARRAYS = ("incomeStatementHistory", "balanceSheetStatements", "cashflowStatements")
NON_ITEMS = ("maxAge", "endDate")

# Profile modules from weakest to strongest; a stronger module's value wins.
PROFILE_MODULES = ("summaryProfile", "quoteType", "defaultKeyStatistics", "assetProfile",
                   "summaryDetail")

NUMBER_TEXT = r"^-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def json_kind(v) -> Column:
    """Type of a compact JSON value: string, object, array, boolean, null or number."""
    v = _col(v)
    return (F.when(v.isNull() | (v == "null"), "null")
            .when(v.startswith('"'), "string")
            .when(v.startswith("{"), "object")
            .when(v.startswith("["), "array")
            .when(v.isin("true", "false"), "boolean")
            .otherwise("number"))


def json_text(v) -> Column:
    """Plain text of a JSON value: strings unquoted, other values as their JSON text."""
    wrapped = F.concat(F.lit('{"v":'), _col(v), F.lit("}"))
    return F.from_json(wrapped, "v string")["v"]


def json_num(v) -> Column:
    """A JSON number as a double; NULL for every other value."""
    t = F.trim(_col(v))
    return F.when(t.rlike(NUMBER_TEXT), t.cast("double"))


def _period_end(t) -> Column:
    t = _col(t)
    epoch = F.to_date(F.timestamp_seconds(F.floor(t.cast("double")).cast("long")))
    return F.when(t.rlike(r"^-?[0-9]+(\.[0-9]+)?$"), epoch) \
        .otherwise(F.try_to_date(t, "yyyy-MM-dd"))


def financial_statements(modules: DataFrame) -> DataFrame:
    """One row per statement item and period, yearly and quarterly.

    ``item_pos`` is the key's position in its record; ``maxAge`` and
    ``endDate`` are not items.  Values missing or ``{}`` are NULL.
    """
    names = list(STATEMENT_MODULES)
    statement = F.create_map(*[x for m in names for x in (F.lit(m), F.lit(STATEMENT_MODULES[m][0]))])
    freq = F.create_map(*[x for m in names for x in (F.lit(m), F.lit(STATEMENT_MODULES[m][1]))])
    schema = "struct<" + ", ".join(f"{a}: array<map<string,string>>" for a in RECORD_ARRAYS) + ">"
    parsed = F.from_json(F.col("value_json"), schema)
    records = F.coalesce(*[parsed[a] for a in RECORD_ARRAYS])
    df = modules.filter(F.col("module").isin(*names)).select(
        "payload_id", "symbol", statement[F.col("module")].alias("statement"),
        freq[F.col("module")].alias("freq"), F.explode(records).alias("rec"))
    df = df.select("payload_id", "symbol", "statement", "freq",
                   _period_end(unwrap_raw(F.col("rec")["endDate"])).alias("period_end"),
                   F.posexplode("rec").alias("item_pos", "item", "raw"))
    return df.filter(~F.col("item").isin(*NON_ITEMS)).select(
        "payload_id", "symbol", "statement", "freq", "period_end", "item",
        F.col("item_pos").cast("int").alias("item_pos"),
        variant_number(F.try_parse_json("raw")).alias("value"))


EARNINGS_SERIES = {  # series: its path in the module and the numbers of its elements
    "yearly": ("$.financialsChart.yearly", ("revenue", "earnings")),
    "quarterly": ("$.financialsChart.quarterly", ("revenue", "earnings")),
    "results": ("$.earningsChart.quarterly", ("actual", "estimate")),
}
EARNINGS_NUMBERS = ("revenue", "earnings", "actual", "estimate")


def _module(modules: DataFrame, name: str) -> DataFrame:
    """One module of each page, parsed once into a VARIANT column ``v``."""
    return modules.filter(F.col("module") == name).select(
        "payload_id", "symbol", F.try_parse_json("value_json").alias("v"))


def earnings_history(modules: DataFrame) -> DataFrame:
    """Yearly and quarterly revenue and earnings, and quarterly actual against estimate."""
    def series(name, path, fields):
        def row(x, i):
            numbers = [(variant_number(x[f]) if f in fields else F.lit(None).cast("double")).alias(f)
                       for f in EARNINGS_NUMBERS]
            return F.struct(F.lit(name).alias("series"), i.cast("int").alias("pos"),
                            variant_text(x["date"]).alias("period"), *numbers)
        members = ", ".join(f"{f}: variant" for f in ("date", *fields))
        return F.transform(F.try_variant_get("v", path, f"array<struct<{members}>>"), row)

    rows = F.array(*[series(name, path, fields) for name, (path, fields) in EARNINGS_SERIES.items()])
    return _module(modules, "earnings").select("payload_id", "symbol", F.inline(F.flatten(F.array_compact(rows))))


def esg_scores(modules: DataFrame) -> DataFrame:
    """Scalar sustainability scores per page, labelled ``<ratingYear>-<ratingMonth>``."""
    def part(name):
        return F.try_variant_get("v", f"$.{name}", "long").cast("string")

    # The text map keeps numbers as they were written; the VARIANT tells them from text.
    entries = modules.filter(F.col("module") == "esgScores").select(
        "payload_id", "symbol", F.try_parse_json("value_json").alias("v"),
        F.explode(F.from_json("value_json", "map<string,string>")).alias("attribute", "text"))
    value = F.try_variant_get("v", "$", "map<string,variant>")[F.col("attribute")]
    scores = entries.filter(~F.col("attribute").isin("maxAge", "ratingYear", "ratingMonth")).select(
        "payload_id", "symbol", F.concat(part("ratingYear"), F.lit("-"), part("ratingMonth")).alias("period"),
        "attribute", F.when(variant_text(value).isNotNull(), unwrap_raw("text")).alias("value_text"),
        variant_number(value).alias("value_num"))
    return scores.filter(F.col("value_text").isNotNull())


def earnings_calendar(modules: DataFrame) -> DataFrame:
    """Each upcoming earnings date per page with its estimates."""
    def estimate(name, alias):
        return variant_number(F.try_variant_get("v", f"$.earnings.{name}", "variant")).alias(alias)

    dates = _module(modules, "calendarEvents").select(
        "payload_id", "symbol", "v",
        F.posexplode(F.try_variant_get("v", "$.earnings.earningsDate", "array<variant>")).alias("pos", "day"))
    return dates.select(
        "payload_id", "symbol", F.col("pos").cast("int").alias("pos"),
        F.timestamp_seconds(variant_number(F.col("day")).cast("long")).alias("earnings_date"),
        estimate("earningsAverage", "earnings_avg"), estimate("earningsLow", "earnings_low"),
        estimate("earningsHigh", "earnings_high"), estimate("revenueAverage", "revenue_avg"))


RATING_FIELDS = {"firm": "firm", "toGrade": "to_grade", "fromGrade": "from_grade", "action": "action"}


def recommendations(modules: DataFrame) -> DataFrame:
    """Analyst rating changes per symbol in time order (one page per symbol)."""
    members = ", ".join(f"{f}: variant" for f in ("epochGradeDate", *RATING_FIELDS))
    history = _module(modules, "upgradeDowngradeHistory").select(
        "symbol", F.explode(F.try_variant_get("v", "$.history", f"array<struct<{members}>>")).alias("x"))
    h = history.select("symbol",
                       F.timestamp_seconds(variant_number(F.col("x.epochGradeDate")).cast("long")).alias("graded_at"),
                       *[variant_text(F.col(f"x.{f}")).alias(name) for f, name in RATING_FIELDS.items()])
    w = Window.partitionBy("symbol").orderBy("graded_at", "firm", "to_grade", "from_grade",
                                             "action")
    return h.select("symbol", F.row_number().over(w).cast("int").alias("rank"), "graded_at",
                    "firm", "to_grade", "from_grade", "action")


def company_info(entries: DataFrame) -> DataFrame:
    """Merged profile per symbol: for each key the strongest module's value wins.

    ``regularMarketPrice`` is set to the winning ``regularMarketOpen`` value
    (NULL when there is none).
    """
    priority = F.create_map(*[x for i, m in enumerate(PROFILE_MODULES)
                              for x in (F.lit(m), F.lit(i))])
    e = entries.filter(F.col("module").isin(*PROFILE_MODULES)).withColumn(
        "priority", priority[F.col("module")])

    def entry(attribute, value, rank):
        return F.struct(attribute.alias("attribute"), value.cast("string").alias("value_json"),
                        rank.cast("int").alias("priority"))

    key, value, rank = F.col("key"), F.col("value_json"), F.col("priority")
    price = F.lit("regularMarketPrice")
    # The first key of a module also stands for a missing price, below any real one.
    own = F.when(key != price, entry(key, value, rank))
    copied = (F.when(key == "regularMarketOpen", entry(price, value, rank))
              .when(F.col("pos") == 0, entry(price, F.lit(None), F.lit(-1))))
    won = (e.select("symbol", F.inline(F.array_compact(F.array(own, copied))))
           .groupBy("symbol", "attribute")
           .agg(F.max_by("value_json", "priority").alias("value_json")))
    kind = json_kind("value_json")
    return won.select(
        "symbol", "attribute",
        F.when(kind.isin("object", "array"), F.col("value_json"))
        .when(kind == "null", F.lit(None).cast("string"))
        .otherwise(json_text("value_json")).alias("value_text"),
        json_num("value_json").alias("value_num"))


def latest_statement_items(statements: DataFrame) -> DataFrame:
    """EBIT and net income of each symbol's newest quarterly and yearly income statement."""
    inc = statements.filter(F.col("statement") == "income")
    per = inc.groupBy("symbol", "freq", "period_end").agg(
        F.max(F.when(F.col("item") == "ebit", F.col("value"))).alias("ebit"),
        F.max(F.when(F.col("item") == "netIncome", F.col("value"))).alias("net_income"))
    best = (per.filter(F.col("period_end").isNotNull()).groupBy("symbol", "freq")
            .agg(F.max(F.struct("period_end", "ebit", "net_income")).alias("b")))
    return best.select("symbol", "freq", F.col("b.period_end").alias("period_end"),
                       F.col("b.ebit").alias("ebit"), F.col("b.net_income").alias("net_income"))


def period_growth(statements: DataFrame, item: str = "cash") -> DataFrame:
    """Newest quarterly balance-sheet value of ``item`` and its growth over the previous quarter.

    Each symbol keeps only its two newest periods, so the per-symbol list is
    bounded regardless of history length.
    """
    bs = statements.filter((F.col("statement") == "balance") & (F.col("freq") == "quarterly")
                           & F.col("period_end").isNotNull())
    per = bs.groupBy("symbol", "period_end").agg(
        F.max(F.when(F.col("item") == item, F.col("value"))).alias("v"))
    rank = F.row_number().over(Window.partitionBy("symbol").orderBy(F.col("period_end").desc()))
    top = per.withColumn("r", rank).filter(F.col("r") <= 2)
    pair = top.groupBy("symbol").agg(
        F.max(F.when(F.col("r") == 1, F.col("period_end"))).alias("period_end"),
        F.max(F.when(F.col("r") == 1, F.col("v"))).alias("cash"),
        F.max(F.when(F.col("r") == 2, F.col("v"))).alias("cash_prev"))
    return pair.select("symbol", "period_end", "cash", "cash_prev",
                       F.try_divide(F.col("cash") - F.col("cash_prev"), F.col("cash_prev"))
                       .alias("growth"))


def title_labels(statements: DataFrame) -> DataFrame:
    """Each distinct statement item name with its readable title."""
    return statements.select("item").distinct().select("item", title_label("item").alias("title"))
