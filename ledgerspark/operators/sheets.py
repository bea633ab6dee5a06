"""Choosing the statement sheets of each workbook."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerspark.functions.text import first_year
from ledgerspark.session import tasks_for
from ledgerspark.sources.workbooks import list_sheets

STATEMENTS = ("income", "balance", "cash")

# Exact sheet names for each statement type, lowest priority first. When a
# workbook holds several, the last listed one present wins.
STATEMENT_ALIASES = {
    "income": [
        "Consolidated_Statements_of_Inc",
        "Consolidated Statements of Inco",
        "CONSOLIDATED STATEMENTS OF INCO",
        "Consolidated_Statements_of_Inco",
        "Consolidated Statements of Oper",
        "CONSOLIDATED STATEMENTS OF OPER",
    ],
    "balance": [
        "Consolidated_Balance_Sheets",
        "Consolidated Balance Sheets",
        "CONSOLIDATED BALANCE SHEETS",
    ],
    "cash": [
        "Consolidated Statements of Cas",
        "Consolidated_Statements_of_Cas",
        "Consolidated_Statements_of_Cash",
        "Consolidated Statements of Cash",
        "CONSOLIDATED STATEMENTS OF CASH",
    ],
}

# Loose sheet-name patterns, matched against the whole name. Each allows one
# character after the stem, so "Consolidated Balance Sheets" does not match.
SHEET_PATTERNS = {
    "income": r"^.*.Inco*.$",
    "balance": r"^.*.Balance*.$",
    "cash flow": r"^.*.Cash*.$",
}


def alias_lookup(aliases: dict[str, list[str]]):
    pairs = []
    for statement, names in aliases.items():
        for priority, name in enumerate(names):
            pairs.append((F.lit(name), F.struct(F.lit(statement).alias("statement"),
                                                F.lit(priority).alias("priority"))))
    return F.create_map(*chain.from_iterable(pairs))


def classify_sheets(sheets: DataFrame, aliases: dict[str, list[str]] | None = None) -> DataFrame:
    """Pick each readable workbook's income, balance and cash-flow sheet by
    exact, case-sensitive alias; the alias of highest priority wins, then the
    lower ``sheet_idx``. ``sheets`` is :func:`list_sheets` output.

    The alias table is a literal map evaluated in generated code, so there is
    no join; the pick is one partially aggregated group-by per workbook.
    Output: ``path, cik, accession, statement, sheet_idx, sheet_name``.
    """
    hit = F.try_element_at(alias_lookup(aliases or STATEMENT_ALIASES), F.col("sheet_name"))
    tagged = sheets.select("path", "cik", "accession", "sheet_idx", "sheet_name", hit.alias("hit")) \
        .where(F.col("hit").isNotNull())
    best = tagged.groupBy("path", F.col("hit.statement").alias("statement")).agg(
        F.max_by(F.struct("cik", "accession", "sheet_idx", "sheet_name"),
                 F.struct(F.col("hit.priority"), -F.col("sheet_idx"))).alias("b"))
    return best.select("path", "b.cik", "b.accession", "statement", "b.sheet_idx", "b.sheet_name")


def match_sheets(sheets: DataFrame, patterns: dict[str, str] | None = None) -> DataFrame:
    """Pick statement sheets by name pattern, the matching sheet with the
    highest ``sheet_idx`` winning. Output: ``path, statement, sheet_idx,
    sheet_name``."""
    patterns = patterns or SHEET_PATTERNS
    hits = F.filter(
        F.array(*[F.when(F.col("sheet_name").rlike(p), F.lit(s)) for s, p in patterns.items()]),
        lambda x: x.isNotNull())
    tagged = sheets.select("path", "sheet_idx", "sheet_name", F.explode(hits).alias("statement"))
    best = tagged.groupBy("path", "statement").agg(
        F.max_by(F.struct("sheet_idx", "sheet_name"), "sheet_idx").alias("b"))
    return best.select("path", "statement", "b.sheet_idx", "b.sheet_name")


def classify_rejects(readable: DataFrame, chosen: DataFrame) -> DataFrame:
    """Quarantine rows for each readable workbook and statement type with no
    chosen sheet. ``readable`` has one row per workbook path."""
    wanted = readable.select("path", F.explode(F.array(*[F.lit(s) for s in STATEMENTS])).alias("statement"))
    missing = wanted.join(chosen.select("path", "statement"), ["path", "statement"], "left_anti")
    return missing.select(
        "path", F.lit("classify").alias("stage"), "statement",
        F.lit(None).cast("int").alias("row_idx"), F.lit(None).cast("int").alias("col_idx"),
        F.concat(F.lit("no sheet named as a "), F.col("statement"), F.lit(" statement")).alias("reason"),
    )


def chosen_sheets(workbook_sheets: DataFrame, filings: DataFrame | None = None) -> DataFrame:
    """Per chosen statement sheet: ``path, cik, accession, statement,
    sheet_idx`` and, when ``filings`` is given, the filing's ``form``.
    Built from the sheet lists and the index alone; no cell is read."""
    chosen = classify_sheets(list_sheets(workbook_sheets)).drop("sheet_name")
    if filings is not None:
        chosen = chosen.join(filings.select("cik", "accession", "form"), ["cik", "accession"], "left")
    return chosen


def rows_with_report_year(sheets: DataFrame, sheet_cells: DataFrame) -> DataFrame:
    """All rows of the chosen statement sheets (:func:`chosen_sheets`), each with its
    ``cells`` (an array of ``col_idx`` and ``text``), the sheet's metadata and the workbook's
    ``report_year``, from a single scan of the cells.

    Cells are laid out by workbook, and those of other sheets are dropped before anything
    is sorted. One sort then serves to gather the cells of each row, to add the sheets, folded
    into one row per workbook, and to find the report year. A workbook is bounded in size. The
    report year is the first four-digit run of the first sheet's two header
    rows, by column, row 0 before row 1. Further columns of ``sheets`` are carried along.

    The numbers of all chosen sheets, a few dozen at most, are read first and
    filter the scan, so notes behind the last statement are neither read nor
    shuffled. Cells that repeat much are small when shuffled but not when sorted, so their
    number, not their size, says how many tasks share them.
    """
    meta_cols = [c for c in sheets.columns if c not in ("path", "sheet_idx", "statement")]
    numbers = {0} | {row[0] for row in sheets.select("sheet_idx").distinct().collect()}
    sheet_cells = sheet_cells.where(F.col("sheet_idx").isin(*sorted(numbers)))
    tasks = tasks_for(sheet_cells)
    books = sheets.groupBy("path").agg(
        F.collect_list(F.struct("sheet_idx", "statement", *meta_cols)).alias("chosen"))
    is_header = (F.col("sheet_idx") == 0) & (F.col("row_idx") <= 1)
    numbers_of = books.select("path", F.col("chosen.sheet_idx").alias("numbers")).repartition(tasks, "path")
    cells = sheet_cells.select("path", "sheet_idx", "row_idx", "col_idx", "text").repartition(tasks, "path") \
        .join(numbers_of.hint("shuffle_hash"), "path") \
        .where(is_header | F.array_contains("numbers", F.col("sheet_idx"))).drop("numbers")
    # A grouping would sort the cells twice more, since it keeps only a few lists in a hash table.
    row = Window.partitionBy("path", "sheet_idx", "row_idx").orderBy("col_idx")
    whole_row = row.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    rows = cells.select("path", "sheet_idx", "row_idx", F.row_number().over(row).alias("place"),
                        F.collect_list(F.struct("col_idx", "text")).over(whole_row).alias("cells")) \
        .where("place = 1").drop("place") \
        .join(books.repartition(tasks, "path"), "path") \
        .withColumn("chosen", F.filter("chosen", lambda s: s["sheet_idx"] == F.col("sheet_idx")))
    years = F.transform("cells", lambda c: F.struct(c["col_idx"], F.col("row_idx"), first_year(c["text"]).alias("year")))
    first = F.min(F.when(is_header, F.array_min(F.filter(years, lambda y: y["year"].isNotNull()))))
    return rows.withColumn("report_year", first.over(Window.partitionBy("path"))["year"]) \
        .withColumn("sheet", F.explode("chosen")) \
        .select("path", "sheet_idx", "row_idx", "sheet.statement", *[f"sheet.{c}" for c in meta_cols], "report_year", "cells")


def cells_with_report_year(sheets: DataFrame, sheet_cells: DataFrame) -> DataFrame:
    """The cells of :func:`rows_with_report_year`, one by one."""
    rows = rows_with_report_year(sheets, sheet_cells)
    return rows.select(*[c for c in rows.columns if c != "cells"], F.inline("cells"))
