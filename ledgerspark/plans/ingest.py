"""End-to-end ingest: filing index and landed workbooks to the statement store."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.operators import filings as fl
from ledgerspark.operators.sheets import cells_with_report_year, chosen_sheets, classify_rejects
from ledgerspark.session import materialize
from ledgerspark.sources import store
from ledgerspark.sources.filing_index import read_filing_index
from ledgerspark.sources.workbooks import open_rejects, readable_workbooks


def store_new_statements(spark: SparkSession, sheets: DataFrame, sheet_cells: DataFrame, path: str) -> None:
    """Store the cells of the chosen ``sheets`` that the store at ``path`` lacks.

    Stored statements are taken off the sheet list before any cell is read, so a
    run costs what is new, and a run without news reads no cells.
    """
    def new_cells(stored: DataFrame | None) -> DataFrame | None:
        new = materialize(store.pending_statements(sheets, stored))
        return None if new.isEmpty() else cells_with_report_year(new, sheet_cells)

    store.append_load(spark, path, new_cells)


@dataclass
class IngestResult:
    manifest: DataFrame   # workbooks of the chosen filings, with ``landed``
    rejects: DataFrame    # unreadable workbooks and missing statement sheets
    store: DataFrame      # the statement store after the run


def ingest_filings(spark: SparkSession, registry: DataFrame, index_lines: DataFrame,
                   workbook_sheets: DataFrame, sheet_cells: DataFrame, landed_files: DataFrame,
                   store_path: str, form: str = fl.ANNUAL_FORM, manifest_path: str | None = None,
                   rejects_path: str | None = None) -> IngestResult:
    """Store the statement sheets of every landed, readable workbook whose
    filing is one of the registry companies' filings of ``form``.

    The index is scanned once; the manifest lists every wanted workbook and
    whether it landed. Only landed workbooks are read; statements already in
    the store are skipped, so a rerun, or a rerun after a failed run, leaves
    the same store with no cell twice.

    When ``manifest_path`` and ``rejects_path`` are given, the run also
    replaces the download manifest (every wanted workbook, landed or not) and
    the quarantine list (unreadable workbooks, missing statement sheets) at
    those paths, as Parquet snapshots of this run.
    """
    filings = read_filing_index(index_lines)
    found = fl.find_filings(filings, registry, form)
    manifest = fl.report_urls(found, landed_files)
    if manifest_path:
        manifest.write.mode("overwrite").parquet(manifest_path)
        manifest = spark.read.parquet(manifest_path)
    wanted = manifest.where("landed").select("path", "cik", "accession")
    books = workbook_sheets.join(wanted.select("path"), "path", "left_semi")
    meta = chosen_sheets(books).withColumn("form", F.lit(form))
    store_new_statements(spark, meta, sheet_cells, store_path)
    chosen = meta.select("path", "statement")
    rejects = open_rejects(books).unionByName(classify_rejects(readable_workbooks(books), chosen))
    if rejects_path:
        rejects.write.mode("overwrite").parquet(rejects_path)
        rejects = spark.read.parquet(rejects_path)
    return IngestResult(manifest, rejects, store.read_statement_store(spark, store_path))
