"""Quarterly statements, kept by period end instead of fiscal year."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerspark.functions.text import parse_amount, strip_spaces
from ledgerspark.operators.periods import MARKER_LABEL, annotate_periods
from ledgerspark.operators.sheets import STATEMENT_ALIASES, alias_lookup, rows_with_report_year
from ledgerspark.operators.units import with_units
from ledgerspark.session import materialize, tasks_for
from ledgerspark.sources.filing_index import read_filing_index
from ledgerspark.sources.workbooks import list_sheets

# Quarterly reports also use condensed statements; annual names outrank them.
QUARTERLY_ALIASES = {
    "income": ["Condensed Consolidated Stateme", *STATEMENT_ALIASES["income"]],
    "balance": ["Condensed Consolidated Balanc", *STATEMENT_ALIASES["balance"]],
    "cash": STATEMENT_ALIASES["cash"],
}
PERIOD_END = (r"^(?:(Jan)(?:uary)?|(Feb)(?:ruary)?|(Mar)(?:ch)?|(Apr)(?:il)?|(May)|(Jun)e?|(Jul)y?|(Aug)(?:ust)?"
              r"|(Sep)(?:tember)?|(Oct)(?:ober)?|(Nov)(?:ember)?|(Dec)(?:ember)?)\.? ([0-9]{1,2}), ([0-9]{4})$")

SPAN = r"([0-9]+) Months Ended"


def period_end(text: Column) -> Column:
    """A date like ``Mar. 31, 2021``, the month in full or as three letters; else NULL."""
    plain = F.regexp_replace(strip_spaces(text), PERIOD_END, "$1$2$3$4$5$6$7$8$9$10$11$12 $13, $14")
    return F.when(strip_spaces(text).rlike(PERIOD_END), F.try_to_timestamp(plain, F.lit("MMM d, yyyy"))).cast("date")


def dated_figures(sheets: DataFrame, sheet_cells: DataFrame) -> DataFrame:
    """The value cells of each report's statements with ``period_end``, ``months`` and units.

    ``sheets`` are the candidates with their ``priority``; of each statement the best one
    counts, and of columns with the same period the leftmost. Cells are shuffled
    once, by workbook.
    """
    def ends(column: Column) -> Column:
        return F.array_max(F.transform(F.filter("headers", lambda h: (
            (h["row"] == F.col("header_row")) & (h["col"] == column))), lambda h: period_end(h["text"])))

    def months(column: Column) -> Column:
        # A heading over several columns stands in the first of them.
        spans = F.transform(F.filter("headers", lambda h: (
            (h["row"] == 0) & (h["col"] <= column) & h["text"].rlike(SPAN))), lambda h: F.struct(
                h["col"], F.regexp_extract(h["text"], SPAN, 1).try_cast("int").alias("months")))
        return F.coalesce(F.array_max(spans)["months"], F.lit(0))

    dated = with_units(annotate_periods(rows_with_report_year(sheets, sheet_cells), {"period_end": ends, "months": months})) \
        .where((F.col("col_idx") >= 1) & F.col("period_end").isNotNull())
    choice = F.struct(F.col("priority"), -F.col("sheet_idx"))
    statement = ["path", "statement"]
    period = [*statement, "sheet_idx", "period_end", "months"]
    # This order serves both windows, so the cells are sorted once.
    return dated.sortWithinPartitions(*period) \
        .withColumn("is_chosen", choice == F.max(choice).over(Window.partitionBy(*statement))) \
        .withColumn("leftmost", F.min("col_idx").over(Window.partitionBy(*period))) \
        .where(F.col("is_chosen") & (F.col("col_idx") == F.col("leftmost")))


def period_figures(workbook_sheets: DataFrame, sheet_cells: DataFrame, filings: DataFrame,
                   form: str, statements: tuple[str, ...], units: tuple[str, ...] = ()) -> DataFrame:
    """Every figure of one form's reports by period, each period from the earliest report
    that has it, with that report's ``filed`` and the chosen ``units`` columns."""
    wanted = filings.where(F.col("form") == form).select("cik", "accession", "filed")
    sheets = list_sheets(workbook_sheets) \
        .withColumn("hit", F.try_element_at(alias_lookup(QUARTERLY_ALIASES), F.col("sheet_name"))) \
        .where(F.col("hit.statement").isin(*statements)).join(wanted, ["cik", "accession"]) \
        .select("path", "sheet_idx", "cik", "accession", "filed", "hit.statement", "hit.priority")
    period = ["cik", "statement", "period_end", "months"]
    rows = materialize(dated_figures(materialize(sheets), sheet_cells).select(
        *period, "accession", "filed", "account", "occurrence", "text", *units,
        (F.col("row_idx") == F.col("header_row")).alias("is_header")))
    first = rows.where("is_header").groupBy(*period).agg(F.min(F.struct("filed", "accession")).alias("f")) \
        .select(*period, "f.accession")
    is_marker = (F.col("account") == MARKER_LABEL) & (F.col("occurrence") == 1)
    # Stored rows that repeat much look small enough to be copied to every task or shared by few, but are not.
    tasks, report = tasks_for(rows), [*period, "accession"]
    return rows.where(F.col("account").isNotNull() & ~is_marker).repartition(tasks, *report).hint("merge") \
        .join(first.repartition(tasks, *report), report) \
        .select(*period, "account", "occurrence", "accession", "filed", *units, parse_amount(F.col("text")).alias("amount"))


def quarterly_statements(workbook_sheets: DataFrame, sheet_cells: DataFrame, index_lines: DataFrame,
                         form: str = "10-Q") -> DataFrame:
    """Every figure of quarterly reports by period end and number of months (0
    for a balance at a date), each period from the earliest report that has it."""
    return period_figures(workbook_sheets, sheet_cells, read_filing_index(index_lines), form, tuple(QUARTERLY_ALIASES)) \
        .drop("filed")


def trailing_income(quarters: DataFrame, years: DataFrame) -> DataFrame:
    """Twelve months' income at the end of each quarter: ``cik, account, occurrence, month, value``.

    Both inputs hold ``cik, account, occurrence, period_end, filed, accession, value``, of three
    months and of twelve. A period belongs to the month of the day ten days before its end,
    since some companies close on a weekday near the month's end; of periods in one
    month the one filed first counts. Where a year ends, its own figure stands. In between it is the last
    year's, plus the quarters since, less the same quarters a year earlier; with any of
    these missing there is no row.

    After the choice of periods a company has at most one figure a month and line, and
    all further steps work on them where they lie.
    """
    periods = quarters.withColumn("kind", F.lit("quarter")).unionByName(years.withColumn("kind", F.lit("year"))) \
        .withColumn("month", F.trunc(F.date_sub("period_end", 10), "month"))
    key = ["cik", "kind", "month"]
    first = periods.groupBy(*key).agg(F.min(F.struct("filed", "accession", F.datediff(F.lit("1970-01-01"), "period_end").alias("age"))).alias("f"))
    chosen = periods.join(first, key).where(
        (F.col("accession") == F.col("f.accession")) & (F.datediff(F.lit("1970-01-01"), "period_end") == F.col("f.age")))
    line = ["cik", "account", "occurrence"]
    lines = chosen.repartition("cik").groupBy(*line, "month").agg(
        *[F.max(F.when(F.col("kind") == kind, F.col("value"))).alias(kind) for kind in ("quarter", "year")],
        F.max(F.when(F.col("kind") == "year", F.col("month"))).alias("year_end")) \
        .withColumn("number", F.year("month") * 12 + F.month("month"))
    so_far = Window.partitionBy("cik").orderBy("number").rangeBetween(Window.unboundedPreceding, 0)
    at = Window.partitionBy(*line).orderBy("number")

    def back(column: str, months: int) -> Column:
        return F.max(column).over(at.rangeBetween(-months, -months))

    since = F.months_between("month", "last_year")
    value, change = F.when(since == 0, F.col("year")), F.lit(0.0)
    for months in (3, 6, 9):
        change = change + back("quarter", months - 3) - back("quarter", months + 9)
        value = value.when(since == months, back("year", months) + change)
    return lines.withColumn("last_year", F.max("year_end").over(so_far)) \
        .select(*line, "month", value.alias("value")).where("value is not null")


def trailing_twelve_months(workbook_sheets: DataFrame, sheet_cells: DataFrame, index_lines: DataFrame) -> DataFrame:
    """Every company's income over the last twelve months at each quarter's end, in whole
    dollars, from quarterly and annual reports together (see :func:`trailing_income`)."""
    filings = read_filing_index(index_lines)

    def income(form: str, months: int) -> DataFrame:
        figures = period_figures(workbook_sheets, sheet_cells, filings, form, ("income",), ("measure", "scale"))
        return figures.where((F.col("months") == months) & (F.col("measure") == "money")).select(
            "cik", "account", "occurrence", "period_end", "filed", "accession", (F.col("amount") * F.col("scale")).alias("value"))

    return trailing_income(income("10-Q", 3), income("10-K", 12))
