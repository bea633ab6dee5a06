"""Landed financial-report workbooks: sheet lists, header rows and cells."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.functions.text import accession_from_path, first_year


def list_sheets(workbook_sheets: DataFrame) -> DataFrame:
    """Sheets of every readable workbook: ``path, cik, accession, sheet_idx,
    sheet_name``. Workbooks that could not be opened are left to
    :func:`open_rejects`."""
    return workbook_sheets.where(F.col("status") == "ok").select(
        "path", "cik", accession_from_path(F.col("path")).alias("accession"),
        "sheet_idx", "sheet_name",
    )


def readable_workbooks(workbook_sheets: DataFrame) -> DataFrame:
    """One row per readable workbook: ``path, cik, accession``."""
    return list_sheets(workbook_sheets).select("path", "cik", "accession").dropDuplicates(["path"])


def open_rejects(workbook_sheets: DataFrame) -> DataFrame:
    """Quarantine rows for workbooks that could not be opened, with the
    opener's status as the reason."""
    bad = workbook_sheets.where(F.col("status") != "ok").groupBy("path").agg(
        F.min("status").alias("reason"))
    return bad.select(
        "path", F.lit("open").alias("stage"), F.lit(None).cast("string").alias("statement"),
        F.lit(None).cast("int").alias("row_idx"), F.lit(None).cast("int").alias("col_idx"),
        "reason",
    )


def report_year(workbook_sheets: DataFrame, sheet_cells: DataFrame) -> DataFrame:
    """The report year of each readable workbook: the first four-digit run in
    the first sheet's two header rows, read by column, row 0 before row 1.
    NULL when there is none. ``path, report_year``."""
    header = sheet_cells.where((F.col("sheet_idx") == 0) & (F.col("row_idx") <= 1)) \
        .select("path", "row_idx", "col_idx", first_year(F.col("text")).alias("year")) \
        .where(F.col("year").isNotNull())
    first = header.groupBy("path").agg(
        F.min_by("year", F.struct("col_idx", "row_idx")).alias("report_year"))
    readable = workbook_sheets.where(F.col("status") == "ok").select("path").distinct()
    return readable.join(first, "path", "left").select("path", "report_year")
