"""Revenue lines and year-over-year growth."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Revenue labels, lowest priority first: 'Revenue' outranks 'Net sales'.
REVENUE_LABELS = ["Net sales", "Revenue"]
GROWTH_LABEL = "Growth rate"


def _revenue_rank(account_col: str = "account"):
    ranks = F.create_map(*[x for i, name in enumerate(REVENUE_LABELS) for x in (F.lit(name), F.lit(i))])
    return F.try_element_at(ranks, F.col(account_col))


def revenue_series(statement: DataFrame, use_filled: bool = True) -> DataFrame:
    """Each company's revenue per fiscal year from its income statement rows.

    Candidates are occurrence-1 rows labelled exactly 'Revenue' or 'Net sales'.
    Per year a reported amount beats a filled one (when ``use_filled`` and the
    input has ``is_filled``), then 'Revenue' beats 'Net sales'.
    Output: ``cik, fiscal_year, account, revenue``.
    """
    cand = statement.where((F.col("occurrence") == 1) & F.col("account").isin(*REVENUE_LABELS))
    reported = ~F.col("is_filled") if (use_filled and "is_filled" in statement.columns) else F.lit(True)
    best = cand.groupBy("cik", "fiscal_year").agg(
        F.max_by(F.struct("account", "amount"), F.struct(reported, _revenue_rank())).alias("b"))
    return best.select("cik", "fiscal_year", "b.account", F.col("b.amount").alias("revenue"))


def growth_series(revenue: DataFrame) -> DataFrame:
    """Growth per company and year: ``revenue / previous - 1``, where previous
    is the preceding row even across a missing year, and a NULL revenue takes
    the latest earlier value. NULL on the first row and for a zero previous.

    The window partitions by company over one row per year.
    """
    ordered = Window.partitionBy("cik").orderBy("fiscal_year")
    filled = F.last("revenue", ignorenulls=True).over(
        ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    x = revenue.select("cik", "fiscal_year", filled.alias("revenue"))
    prev = F.lag("revenue").over(ordered)
    return x.select("cik", "fiscal_year", "revenue",
                    (F.try_divide(F.col("revenue"), F.when(prev != 0, prev)) - 1).alias("growth"))


def latest_growth(growth: DataFrame) -> DataFrame:
    """Each company's growth at its largest fiscal year (not an average):
    ``cik, last_year, growth``."""
    return growth.groupBy("cik").agg(
        F.max("fiscal_year").alias("last_year"),
        F.max_by("growth", "fiscal_year").alias("growth"))


def revenue_line(statement: DataFrame) -> DataFrame:
    """Per company, the display line of its revenue row: 'Revenue' (occurrence
    1) if present, else 'Net sales'. ``cik, revenue_line_no``."""
    cand = statement.where((F.col("occurrence") == 1) & F.col("account").isin(*REVENUE_LABELS))
    return cand.groupBy("cik").agg(F.max_by("line_no", _revenue_rank()).alias("revenue_line_no"))


def insert_growth_row(statement: DataFrame, growth: DataFrame) -> DataFrame:
    """Add a 'Growth rate' line directly under each company's revenue line,
    one row per fiscal year of its grid, and move the lines below it down by
    one. Companies without a revenue line are unchanged."""
    line = revenue_line(statement)
    has_filled = "is_filled" in statement.columns
    cols = [c for c in statement.columns]
    shifted = statement.join(line, "cik", "left").withColumn(
        "line_no", F.when(F.col("line_no") > F.col("revenue_line_no"), F.col("line_no") + 1)
        .otherwise(F.col("line_no"))).select(*cols)
    years = statement.select("cik", "fiscal_year").distinct().join(line, "cik")
    rows = years.join(growth.select("cik", "fiscal_year", "growth"), ["cik", "fiscal_year"], "left")
    extra = {
        "account": F.lit(GROWTH_LABEL),
        "occurrence": F.lit(1),
        "line_no": (F.col("revenue_line_no") + 1).cast("int"),
        "amount": F.col("growth"),
    }
    if has_filled:
        extra["is_filled"] = F.lit(False)
    added = rows.select(*[extra[c].alias(c) if c in extra else F.col(c) for c in cols])
    return shifted.unionByName(added)
