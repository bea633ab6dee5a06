"""From raw ingest tables to merged, filled and projected statements."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerspark.operators import forecast as fc
from ledgerspark.operators import growth as gr
from ledgerspark.operators import merge as mg
from ledgerspark.operators import periods as pr
from ledgerspark.operators.sheets import chosen_sheets, classify_rejects, rows_with_report_year
from ledgerspark.session import materialize
from ledgerspark.sources.filing_index import read_filing_index
from ledgerspark.sources.workbooks import open_rejects, readable_workbooks
from ledgerspark.tables import Tables

ANNUAL_FORM = "10-K"
INCOME = "income"

STATEMENT_COLUMNS = ["cik", "account", "occurrence", "fiscal_year", "line_no", "amount", "is_filled"]


@dataclass
class StatementFacts:
    """The stages of statement extraction, as lazy DataFrames over one plan."""

    sheets: DataFrame      # chosen statement sheets with report year and form
    rows: DataFrame        # rows of the chosen sheets with their cells, sheet metadata and form
    annotated: DataFrame   # cells tagged with header row, fiscal year, label
    labelled: DataFrame    # label_periods rows (amount text)
    unmarked: DataFrame    # marker row removed
    facts: DataFrame       # numeric facts (cast_amounts)


def extract_facts(workbook_sheets: DataFrame, sheet_cells: DataFrame,
                  index_lines: DataFrame, statements: tuple[str, ...] | None = None,
                  forms: tuple[str, ...] | None = None) -> StatementFacts:
    """Choose statement sheets, label their periods and cast their amounts.

    ``statements`` and ``forms`` restrict the chosen sheets before any cell is
    touched. Every later step works within one sheet, so the restriction
    gives exactly the rows an unrestricted run would give for those sheets,
    while the join to the cells and the per-sheet shuffle see only them.
    """
    filings = read_filing_index(index_lines)
    meta = chosen_sheets(workbook_sheets, filings)
    if statements is not None:
        meta = meta.where(F.col("statement").isin(*statements))
    if forms is not None:
        meta = meta.where(F.col("form").isin(*forms))
    # One row per chosen sheet, from the sheet lists and the index: small
    # next to the cells. Materialized, it is computed once and the join
    # with the cells is planned against its real size (a broadcast when it
    # is small, a shuffle join otherwise).
    meta = materialize(meta)
    rows = rows_with_report_year(meta, sheet_cells)
    annotated = pr.annotate_periods(rows)
    labelled = pr.periods_to_facts(annotated)
    unmarked = pr.drop_marker_row(labelled)
    return StatementFacts(meta, rows, annotated, labelled, unmarked, pr.cast_amounts(unmarked))


def extract_from_tables(tables: Tables, statements: tuple[str, ...] | None = None,
                        forms: tuple[str, ...] | None = None) -> StatementFacts:
    return extract_facts(tables.workbook_sheets, tables.sheet_cells, tables.index_lines,
                         statements, forms)


def income_from_tables(tables: Tables, form: str = ANNUAL_FORM) -> DataFrame:
    """Numeric facts of one form's income statements only, materialized once."""
    stages = extract_from_tables(tables, (INCOME,), (form,))
    return materialize(stages.facts)


def income_facts(facts: DataFrame, form: str = ANNUAL_FORM) -> DataFrame:
    """Facts of one form's income statements only; filtering before the merge
    keeps all other reports out of every shuffle."""
    return facts.where((F.col("statement") == INCOME) & (F.col("form") == form))


def formatted_statement(facts: DataFrame, form: str = ANNUAL_FORM) -> DataFrame:
    """Every company's multi-year annual income statement: first report wins
    each year, rows align by label, missing amounts are zero-filled."""
    return mg.fill_missing(income_facts(facts, form)).select(*STATEMENT_COLUMNS)


def annual_statements(facts: DataFrame, form: str = ANNUAL_FORM) -> DataFrame:
    """Every company's multi-year annual income, balance-sheet and cash-flow
    statements: first report wins each year, rows align by label, missing
    amounts are zero-filled. Each statement type is its own grid."""
    return mg.fill_missing(facts.where(F.col("form") == form)).select(
        "cik", "statement", "account", "occurrence", "fiscal_year", "line_no", "amount", "is_filled")


def forecast_statement(facts: DataFrame, periods: int = 5, form: str = ANNUAL_FORM) -> DataFrame:
    """History plus ``periods`` projected years per company, every account
    grown at the latest revenue growth, rounding up each year."""
    # The history feeds the output, the growth rates and the projection
    # seeds; computing it once keeps the facts from being merged three times.
    history = materialize(formatted_statement(facts, form))
    growth = gr.latest_growth(gr.growth_series(gr.revenue_series(history)))
    projected = fc.forecast_accounts(history, growth, periods)
    return history.withColumn("is_forecast", F.lit(False)).unionByName(
        projected.select("cik", "account", "occurrence", "fiscal_year", "line_no", "amount",
                         F.lit(False).alias("is_filled"), F.lit(True).alias("is_forecast")))


def statement_with_growth(facts: DataFrame, form: str = ANNUAL_FORM) -> DataFrame:
    """Restated annual income statement (latest report wins, rows of the first
    report, no zero fill) with a growth line under revenue."""
    merged = mg.merge_last(income_facts(facts, form))
    numbered = merged.withColumn("line_no", F.dense_rank().over(
        Window.partitionBy("cik").orderBy("row_idx")))
    # The restated rows feed the output, the revenue line and the growth
    # series; computing them once keeps the facts from being merged again
    # for each.
    rows = materialize(numbered.select("cik", "account", "occurrence", "fiscal_year",
                                       F.col("line_no").cast("int").alias("line_no"), "amount"))
    growth = gr.growth_series(gr.revenue_series(rows, use_filled=False))
    return gr.insert_growth_row(rows, growth)


def ingest_rejects(workbook_sheets: DataFrame, sheet_cells: DataFrame,
                   index_lines: DataFrame) -> DataFrame:
    """Everything the statement ingest could not use, with stage and reason:
    unreadable workbooks, missing statement sheets, yearless value columns,
    sheets with a repeated year and amounts that are not numbers."""
    stages = extract_facts(workbook_sheets, sheet_cells, index_lines)
    chosen = stages.sheets.select("path", "statement").distinct()
    parts = [
        open_rejects(workbook_sheets),
        classify_rejects(readable_workbooks(workbook_sheets), chosen),
        pr.annotation_rejects(stages.annotated),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
