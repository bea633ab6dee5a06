"""Statement sheets to long-form facts: labels, periods and amounts.

The cells arrive laid out by workbook. They are folded into one row per sheet
row, the steps that look across a sheet run on those rows, and the cells are
unfolded at the end; no step shuffles them again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerspark.functions.text import first_year, parse_amount

SHEET_KEY = ["path", "sheet_idx", "statement"]
MARKER_LABEL = "Income Statement [Abstract]"

FACT_COLUMNS = ["path", "cik", "accession", "form", "statement", "report_year", "row_idx",
                "col_idx", "account", "occurrence", "fiscal_year"]
UNIT_COLUMNS = ["measure", "scale"]   # carried along where present


def annotate_periods(cells: DataFrame, column_values: dict[str, Callable[[Column], Column]] | None = None) -> DataFrame:
    """Tag each statement cell with its sheet's header row, its column's
    fiscal year and its row's account label and occurrence.

    The header row is row 1, or row 0 when row 1 has a label in column 0. A
    value column (``col_idx >= 1``) takes its year from the first four-digit
    run in its header-row cell, else in its row-0 cell. Rows after the header
    with a column-0 label are account rows; ``occurrence`` numbers repeats of a
    label by row. ``repeated_year`` flags sheets where two value columns share
    a year.

    ``column_values`` adds further columns: each is a function of a cell's
    ``col_idx`` that may look at ``header_row`` and at ``headers``, the sheet's first two
    rows as an array of ``col``, ``row`` and ``text``.

    ``cells`` may also be rows with their cells in an array, as
    :func:`~ledgerspark.operators.sheets.rows_with_report_year` returns them.
    """
    r = F.col("row_idx")
    row_columns = [c for c in cells.columns if c not in ("col_idx", "text", "cells")]
    rows = cells if "cells" in cells.columns else \
        cells.repartition(*SHEET_KEY).groupBy(*row_columns).agg(F.collect_list(F.struct("col_idx", "text")).alias("cells"))
    label = F.array_max(F.transform(F.filter("cells", lambda x: x["col_idx"] == 0), lambda x: x["text"]))
    # In this order every window below finds its rows, so they are sorted once, before they carry their sheet's headers.
    rows = rows.withColumn("label", label).sortWithinPartitions(*SHEET_KEY, "label", "row_idx")
    header_cells = F.when(r <= 1, F.transform("cells", lambda x: F.struct(
        x["col_idx"].alias("col"), r.alias("row"), first_year(x["text"]).alias("year"), x["text"].alias("text"))))
    rows = rows.withColumn("headers", F.flatten(F.collect_list(header_cells).over(Window.partitionBy(*SHEET_KEY))))
    labelled = F.exists("headers", lambda h: (h["row"] == 1) & (h["col"] == 0))
    rows = rows.withColumn("header_row", F.when(labelled, F.lit(0)).otherwise(F.lit(1)))
    # Sorted by column and row, the last year of each column is its fiscal year.
    years = F.sort_array(F.filter("headers", lambda h: (
        h["year"].isNotNull() & (h["col"] >= 1) & (h["row"] <= F.col("header_row")))))
    rows = rows.withColumn("years", years).withColumn("years", F.filter("years", lambda y, i: (
        ~F.get("years", i + 1)["col"].eqNullSafe(y["col"]))))
    year_of = F.map_from_entries(F.transform("years", lambda y: F.struct(y["col"], y["year"])))
    rows = rows.withColumn("year_of", year_of) \
        .withColumn("repeated_year", F.size(F.array_distinct("years.year")) < F.size("years")) \
        .withColumn("account", F.when(r > F.col("header_row"), F.col("label")))
    same_label = Window.partitionBy(*SHEET_KEY, "label")
    rows = rows.withColumn("place", F.dense_rank().over(same_label.orderBy("row_idx")))
    # Header rows may hold the label too, but are not counted.
    first = F.min(F.when(F.col("account").isNotNull(), F.col("place"))).over(same_label)
    rows = rows.withColumn("occurrence", F.when(F.col("account").isNotNull(), F.col("place") - first + 1))
    dated = F.transform("cells", lambda x: F.struct(
        x["col_idx"].alias("col_idx"), x["text"].alias("text"),
        F.when(x["col_idx"] >= 1, F.try_element_at("year_of", x["col_idx"])).alias("fiscal_year"),
        *(value(x["col_idx"]).alias(name) for name, value in (column_values or {}).items())))
    return rows.select(*row_columns, "header_row", "account", "occurrence", "repeated_year", F.inline(dated))


def periods_to_facts(annotated: DataFrame) -> DataFrame:
    """Facts from annotated cells: one row per cell at an account row and a
    value column with a year, for sheets without a repeated year."""
    facts = annotated.where(
        (F.col("col_idx") >= 1) & F.col("account").isNotNull() & F.col("fiscal_year").isNotNull()
        & ~F.col("repeated_year"))
    cols = FACT_COLUMNS + [c for c in UNIT_COLUMNS if c in annotated.columns]
    if "form" not in annotated.columns:
        facts = facts.withColumn("form", F.lit(None).cast("string"))
    return facts.select(*cols, F.col("text").alias("amount_text"))


def _reject_rows(annotated: DataFrame, kinds: tuple[str, ...]) -> DataFrame:
    """Quarantine rows of the chosen kinds from one pass over the annotated
    cells: ``yearless`` (a value column without a year, ``col_idx`` set),
    ``repeated`` (two value columns share a year, ``col_idx`` NULL) and
    ``cast`` (an amount cell whose text is not a number)."""
    c, fy = F.col("col_idx"), F.col("fiscal_year")
    null_int = F.lit(None).cast("int")
    is_fact = (c >= 1) & F.col("account").isNotNull() & fy.isNotNull() & ~F.col("repeated_year")
    is_marker = F.col("account").eqNullSafe(F.lit(MARKER_LABEL)) & (F.col("occurrence") == 1)
    options = {
        "yearless": F.when((c >= 1) & fy.isNull(), F.struct(
            F.lit("label").alias("stage"), null_int.alias("row_idx"), c.alias("col_idx"),
            F.lit("value column has no year in its header cells").alias("reason"))),
        "repeated": F.when(F.col("repeated_year"), F.struct(
            F.lit("label").alias("stage"), null_int.alias("row_idx"), null_int.alias("col_idx"),
            F.lit("two value columns share a fiscal year").alias("reason"))),
        "cast": F.when(is_fact & ~is_marker & parse_amount(F.col("text")).isNull(), F.struct(
            F.lit("cast").alias("stage"), F.col("row_idx"), c.alias("col_idx"),
            F.concat(F.lit("not an amount: '"), F.col("text"), F.lit("'")).alias("reason"))),
    }
    found = F.filter(F.array(*[options[k] for k in kinds]), lambda x: x.isNotNull())
    rows = annotated.select("path", "statement", F.explode(found).alias("r"))
    # A sheet-level or column-level reject is found on many cells; cast
    # rejects are one per cell already. Partial aggregation collapses the
    # repeats before the shuffle.
    return rows.select("path", "r.stage", "statement", "r.row_idx", "r.col_idx", "r.reason").distinct()


def label_rejects(annotated: DataFrame) -> DataFrame:
    """Quarantine rows for value columns without a year (``col_idx`` set) and
    for sheets where two value columns share a year (``col_idx`` NULL)."""
    return _reject_rows(annotated, ("yearless", "repeated"))


def annotation_rejects(annotated: DataFrame) -> DataFrame:
    """Label and cast rejects of the annotated cells, in one pass."""
    return _reject_rows(annotated, ("yearless", "repeated", "cast"))


def drop_marker_row(facts: DataFrame, marker: str = MARKER_LABEL) -> DataFrame:
    """Drop the first marker row (exact label, occurrence 1) of each statement;
    later occurrences stay."""
    return facts.where(~(F.col("account").eqNullSafe(F.lit(marker)) & (F.col("occurrence") == 1)))


def cast_amounts(facts: DataFrame) -> DataFrame:
    """Amount text to doubles; text that is not a plain decimal number (or lies
    beyond the double range) becomes NULL, see :func:`cast_rejects`."""
    cols = [c for c in facts.columns if c != "amount_text"]
    return facts.select(*cols, parse_amount(F.col("amount_text")).alias("amount"))


def cast_rejects(facts: DataFrame) -> DataFrame:
    """Quarantine rows for each amount text that is not a number."""
    bad = facts.where(parse_amount(F.col("amount_text")).isNull())
    return bad.select("path", F.lit("cast").alias("stage"), "statement", "row_idx", "col_idx",
                      F.concat(F.lit("not an amount: '"), F.col("amount_text"), F.lit("'")).alias("reason"))
