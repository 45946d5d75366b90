"""Company, market and option pages read from their HTML table rows.

Every function takes the rows produced by :func:`tickerlake.sources.html.html_rows`
(payload_id, kind, symbol, table_pos, row_pos, table_class, is_header, cells)
and works with native expressions.  Windows are partitioned by payload, so
each is bounded by one page.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerlake.functions.numbers import (integer_number, magnitude_number, percent_number,
                                          plain_number)

RATIO_TABLE_CLASS = "full vertical"


def _data_rows(rows: DataFrame) -> DataFrame:
    return rows.filter(~F.col("is_header"))


def with_table_header(rows: DataFrame) -> DataFrame:
    """Rows with their table's first header row attached as ``header`` (NULL when none).

    A window over each table, so the rows are read once rather than joined
    to themselves.
    """
    table = (Window.partitionBy("payload_id", "table_pos").orderBy("row_pos")
             .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    return rows.withColumn("header", F.first(F.when(F.col("is_header"), F.col("cells")),
                                             ignorenulls=True).over(table))


def _data_pos() -> F.Column:
    """Position of a data row within its table, from 0."""
    w = Window.partitionBy("payload_id", "table_pos").orderBy("row_pos")
    return (F.row_number().over(w) - 1).cast("int")


def company_ratios(rows: DataFrame) -> DataFrame:
    """Label/value pairs of each ratios page's first two ``full vertical`` tables.

    A row of four cells gives (cell 1, cell 2) and (cell 3, cell 4).  For a
    repeated label the first table wins, and within a table the later row.
    """
    t = rows.filter(F.col("table_class") == RATIO_TABLE_CLASS)
    # Tables are ranked before short and long rows go, so an odd table keeps its place.
    rank = F.dense_rank().over(Window.partitionBy("payload_id").orderBy("table_pos"))
    t = t.withColumn("table_rank", rank).filter((F.col("table_rank") <= 2) & (F.size("cells") == 4))
    pairs = t.select(
        "payload_id", "symbol", "table_rank", "row_pos",
        F.inline(F.array(
            F.struct(F.lit(0).alias("pair"), F.get("cells", 0).alias("attribute"),
                     F.get("cells", 1).alias("value_text")),
            F.struct(F.lit(1).alias("pair"), F.get("cells", 2).alias("attribute"),
                     F.get("cells", 3).alias("value_text")))))
    pairs = pairs.filter(F.col("attribute").isNotNull() & (F.col("attribute") != ""))
    # Lowest table first; within it the latest row and pair.
    order = F.struct("table_rank", (-F.col("row_pos")).alias("r"), (-F.col("pair")).alias("p"),
                     "value_text")
    best = pairs.groupBy("payload_id", "symbol", "attribute").agg(F.min(order).alias("_b"))
    return best.select("payload_id", "symbol", "attribute",
                       F.col("_b.value_text").alias("value_text"),
                       plain_number(F.col("_b.value_text")).alias("value_num"))


def key_stats(rows: DataFrame) -> DataFrame:
    """All two-column tables of each statistics page stacked in order.

    A table qualifies when its widest row has exactly two cells.  Rows whose
    two cells are both empty are dropped; ``pos`` numbers the kept rows.
    """
    widest = F.max(F.size("cells")).over(Window.partitionBy("payload_id", "table_pos"))
    t = rows.withColumn("_w", widest).filter(F.col("_w") == 2)
    t = t.select("payload_id", "symbol", "table_pos", "row_pos",
                 F.get("cells", 0).alias("attribute"), F.get("cells", 1).alias("value_text"))
    t = t.filter(~((F.coalesce(F.col("attribute"), F.lit("")) == "")
                   & (F.coalesce(F.col("value_text"), F.lit("")) == "")))
    pos = F.row_number().over(Window.partitionBy("payload_id").orderBy("table_pos", "row_pos"))
    return t.select("payload_id", "symbol", (pos - 1).cast("int").alias("pos"), "attribute",
                    "value_text", magnitude_number("value_text").alias("value_num"))


def valuation_measures(rows: DataFrame, label: str = "Trailing P/E") -> DataFrame:
    """Cells of the first table holding a row labelled ``Trailing P/E``.

    One row per data row and value column; ``period`` is the column's header
    and column 1 is the current one.
    """
    page = Window.partitionBy("payload_id")
    first_table = F.min(F.when(F.trim(F.get("cells", 0)) == label, F.col("table_pos"))).over(page)
    t = rows.withColumn("_t", first_table).filter(F.col("table_pos") == F.col("_t"))
    data = _data_rows(with_table_header(t))
    cells = data.select("payload_id", "symbol", "row_pos", "header",
                        F.get("cells", 0).alias("attribute"),
                        F.posexplode("cells").alias("col", "value_text"))
    cells = cells.filter(F.col("col") >= 1)
    return cells.select(
        "payload_id", "symbol", "row_pos", F.col("col").cast("int").alias("col"), "attribute",
        F.get("header", F.col("col")).alias("period"), "value_text",
        magnitude_number("value_text").alias("value_num"),
        (F.col("col") == 1).alias("is_current"))


HOLDER_KINDS = ("major", "institutional", "fund")


def holder_tables(rows: DataFrame, kinds=HOLDER_KINDS) -> DataFrame:
    """Major, institutional and fund holders by table position; later tables may be absent.

    The first table lists (percent, label) pairs; the others list holders
    with shares, report date, percent out and value, matched by header.
    """
    kind = F.lit("other")
    for i, name in reversed(list(enumerate(kinds))):
        kind = F.when(F.col("table_pos") == i, F.lit(name)).otherwise(kind)
    data = (_data_rows(with_table_header(rows))
            .withColumn("holder_kind", kind).withColumn("pos", _data_pos()))

    def field(name, fallback_pos):
        idx = F.array_position(F.coalesce(F.col("header"), F.array().cast("array<string>")),
                               name)
        return F.when(idx > 0, F.get("cells", (idx - 1).cast("int"))) \
            .otherwise(F.get("cells", fallback_pos))

    major = F.col("table_pos") == 0
    return data.select(
        "payload_id", "symbol", "holder_kind", "pos",
        F.when(major, F.get("cells", 1)).otherwise(field("Holder", 0)).alias("holder"),
        F.when(~major, integer_number(field("Shares", 1))).alias("shares"),
        F.when(~major, F.try_to_date(F.trim(field("Date Reported", 2)), "MMM d, yyyy"))
        .alias("date_reported"),
        F.when(major, percent_number(F.get("cells", 0)))
        .otherwise(percent_number(field("% Out", 3))).alias("pct_out"),
        F.when(~major, plain_number(field("Value", 4))).alias("value"))


def analyst_estimates(rows: DataFrame) -> DataFrame:
    """Analyst tables in long form, each named by its first header cell."""
    data = _data_rows(with_table_header(rows)).filter(F.col("header").isNotNull())
    data = data.withColumn("row_pos", _data_pos())
    cells = data.select("payload_id", "symbol", F.get("header", 0).alias("table_name"),
                        "row_pos", "header", F.get("cells", 0).alias("attribute"),
                        F.posexplode("cells").alias("col", "value_text"))
    return cells.filter(F.col("col") >= 1).select(
        "payload_id", "symbol", "table_name", "row_pos", F.col("col").cast("int").alias("col"),
        "attribute", F.get("header", F.col("col")).alias("period"), "value_text",
        plain_number("value_text").alias("value_num"))


def _by_header(name: str, contains: bool = False) -> F.Column:
    if contains:
        idx = F.array_position(F.transform("header", lambda h: h.contains(name)), True)
    else:
        idx = F.array_position("header", name)
    return F.when(idx > 0, F.get("cells", (idx - 1).cast("int")))


def market_tables(rows: DataFrame) -> DataFrame:
    """Mover and crypto tables with numeric change, volumes, market cap and supply.

    Columns are found by header text; range and chart columns are dropped.
    """
    first = rows.filter(F.col("table_pos") == 0)
    data = _data_rows(with_table_header(first)).filter(F.col("header").isNotNull())
    data = data.withColumn("pos", _data_pos())
    return data.select(
        "payload_id", "kind", "pos",
        _by_header("Symbol").alias("symbol"), _by_header("Name").alias("name"),
        magnitude_number(_by_header("Price (Intraday)"), percent=False).alias("price"),
        magnitude_number(_by_header("Change"), percent=False).alias("change"),
        percent_number(_by_header("% Change"), "points").alias("pct_change"),
        magnitude_number(_by_header("Volume"), percent=False).alias("volume"),
        magnitude_number(_by_header("Avg Vol", contains=True), percent=False)
        .alias("avg_volume"),
        magnitude_number(_by_header("Market Cap"), percent=False).alias("market_cap"),
        magnitude_number(_by_header("Circulating Supply"), percent=False).alias("supply"))


def index_members(rows: DataFrame) -> DataFrame:
    """Sorted symbols of a constituents page's first table, repeats kept."""
    first = rows.filter(F.col("table_pos") == 0)
    data = _data_rows(with_table_header(first)).filter(F.col("header").isNotNull())
    syms = data.select("payload_id", F.trim(_by_header("Symbol")).alias("symbol"))
    syms = syms.filter(F.col("symbol").isNotNull() & (F.col("symbol") != ""))
    rank = F.row_number().over(Window.partitionBy("payload_id")
                               .orderBy(F.col("symbol").cast("binary")))
    return syms.select(rank.cast("int").alias("rank"), "symbol")


def _plain_text(c: str) -> F.Column:
    """A number as text without an exponent."""
    text = F.col(c).cast("string")
    full = F.regexp_replace(F.col(c).try_cast("decimal(38,12)").cast("string"), r"(\.\d+?)0+$", "$1")
    return F.when(text.contains("E"), full).otherwise(text)


def quote_table(rows: DataFrame, prices: DataFrame, symbols: DataFrame) -> DataFrame:
    """Label/value list of each quote page's first two tables plus a ``Quote Price`` row.

    ``prices`` has (symbol, close).  ``symbols`` lists every symbol with a
    quote page: one whose page has no tables still gets its price.  Repeated
    (attribute, value_text) pairs appear once; ``rank`` orders by attribute,
    then value_text.
    """
    listed = rows.filter((F.col("table_pos") <= 1) & (F.size("cells") == 2)).select(
        "symbol", F.get("cells", 0).alias("attribute"), F.get("cells", 1).alias("value_text"))
    quoted = (prices.filter(F.col("close").isNotNull()).join(symbols, "symbol", "left_semi")
              .select("symbol", F.lit("Quote Price").alias("attribute"),
                      _plain_text("close").alias("value_text")))
    pairs = listed.unionByName(quoted).distinct()
    rank = F.row_number().over(Window.partitionBy("symbol").orderBy("attribute", "value_text"))
    return pairs.select("symbol", rank.cast("int").alias("rank"), "attribute", "value_text",
                        plain_number("value_text").alias("value_num"))


def coerce_cells(rows: DataFrame) -> DataFrame:
    """Every data cell of every table, its text kept and its number where it is a plain one.

    ``value_num`` is the cell read as a plain decimal (sign and thousands
    commas allowed), NULL for any other text; ``value_text`` is unchanged.
    """
    cells = _data_rows(rows).select("payload_id", "kind", "symbol", "table_pos", "row_pos",
                                    F.posexplode("cells").alias("col", "value_text"))
    return cells.select("payload_id", "kind", "symbol", "table_pos", "row_pos",
                        F.col("col").cast("int").alias("col"), "value_text",
                        plain_number("value_text").alias("value_num"))


def magnitude_cells(rows: DataFrame) -> DataFrame:
    """Every data cell after the first column, with its magnitude-parsed number."""
    cells = _data_rows(rows).select("payload_id", "table_pos", "row_pos",
                                    F.posexplode("cells").alias("col", "value_text"))
    return cells.filter(F.col("col") >= 1).select(
        "payload_id", "table_pos", "row_pos", F.col("col").cast("int").alias("col"),
        "value_text", magnitude_number("value_text").alias("value_num"))


def percent_cells(rows: DataFrame, scale: str = "fraction") -> DataFrame:
    """Every cell whose trimmed text ends in ``%``, as a fraction or in points."""
    cells = rows.select("payload_id", "table_pos", "row_pos",
                        F.posexplode("cells").alias("col", "value_text"))
    return cells.filter(F.trim("value_text").endswith("%")).select(
        "payload_id", "table_pos", "row_pos", F.col("col").cast("int").alias("col"),
        "value_text", percent_number("value_text", scale).alias("value"))


STATISTICS_PATTERNS = ("Shares Outstanding", "Quarterly Revenue Growth", "Average Dividend Yield",
                       "Held by Insiders", "Held by Institutions", "Gross Profit", "EBITDA",
                       "Quarterly Earnings Growth", "Total Cash", "Diluted EPS")
VALUATION_PATTERNS = ("Market Cap", "Enterprise Value", "PEG Ratio", "Price/Book", "Price/Sales",
                      "Forward P/E", "Trailing P/E")


def metric_lookup(stats: DataFrame, patterns=STATISTICS_PATTERNS) -> DataFrame:
    """For each pattern, the lowest-``pos`` row whose attribute contains it (case-sensitive).

    ``stats`` has symbol, pos, attribute, value_text and value_num.  Each
    row is tagged with the patterns it matches, so no join is needed.
    """
    pats = F.array(*[F.lit(p) for p in patterns])
    tagged = stats.select("symbol", "pos", "attribute", "value_text", "value_num",
                          F.explode(F.filter(pats, lambda p: F.instr(F.col("attribute"), p) > 0))
                          .alias("metric"))
    best = tagged.groupBy("symbol", "metric").agg(
        F.min(F.struct("pos", "attribute", "value_text", "value_num")).alias("_b"))
    return best.select("symbol", "metric", F.col("_b.attribute").alias("attribute"),
                       F.col("_b.value_text").alias("value_text"),
                       F.col("_b.value_num").alias("value_num"))


def sector_median(ratios: DataFrame) -> DataFrame:
    """Exact median ROCE per sector over companies' ratio pages.

    ``ratios`` is :func:`company_ratios` of one page per symbol.  Non-numeric
    ROCE and sectors that are empty or ``n/a`` are ignored.
    """
    wide = ratios.groupBy("symbol").agg(
        F.max(F.when(F.col("attribute") == "ROCE (%)", F.col("value_num"))).alias("roce"),
        F.max(F.when(F.col("attribute") == "Sector", F.trim("value_text"))).alias("sector"))
    ok = wide.filter(F.col("roce").isNotNull() & F.col("sector").isNotNull()
                     & (F.col("sector") != "") & (F.col("sector") != "n/a"))
    return ok.groupBy("sector").agg(
        F.percentile("roce", F.lit(0.5)).alias("median_roce"),
        F.count(F.lit(1)).alias("n_companies"))
