"""Choosing filings, and the download manifests for index files and workbooks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ANNUAL_FORM = "10-K"

# Download addresses of the quarterly master index and of a filing's
# financial-report workbook.
INDEX_URL = "https://www.sec.gov/Archives/edgar/full-index/%d/QTR%d/master.idx"
ARCHIVE_ROOT = "https://www.sec.gov/Archives/"
WORKBOOK_PATH = "edgar/data/%d/%s/Financial_Report.xlsx"
# Where landed index files are kept, relative to the landing area.
LANDED_INDEX = r"^data/edgar_master_index/master([0-9]{4})QTR([1-4])\.(idx|txt)$"

FILING_COLUMNS = ["entry_pos", "ticker", "cik", "accession", "form", "filed"]


def form_matches(form: str, match: str) -> F.Column:
    """``match='exact'`` keeps exactly ``form``; ``'suffix'`` keeps any form
    ending with it (so ``NT 10-K`` counts as ``10-K``, ``10-K/A`` does not)."""
    if match == "exact":
        return F.col("form") == F.lit(form)
    if match == "suffix":
        return F.col("form").endswith(F.lit(form))
    raise ValueError(f"unknown form match {match!r}")


def find_filings(filings: DataFrame, registry: DataFrame, form: str = ANNUAL_FORM,
                 match: str = "exact") -> DataFrame:
    """Filings of one form for every registry entry with the filing's CIK; a
    CIK shared by several tickers gives one row per entry:
    ``entry_pos, ticker, cik, accession, form, filed``.

    The form filter runs before the join, and the registry side is small, so
    the join is broadcast by adaptive execution when it fits.
    """
    chosen = filings.where(form_matches(form, match)).select("cik", "accession", "form", "filed")
    entries = registry.select("entry_pos", "ticker", F.col("cik_str").alias("cik"))
    return chosen.join(entries, "cik").select(*FILING_COLUMNS)


def pending_index_files(spark: SparkSession, landed_files: DataFrame,
                        first_year: int = 2015, last_year: int = 2026) -> DataFrame:
    """Quarters in ``first_year..last_year`` whose master index has not
    landed (as ``.idx`` or ``.txt``), with download URLs: ``year, quarter, url``."""
    quarters = spark.range(1).select(
        F.explode(F.sequence(F.lit(first_year), F.lit(last_year))).alias("year")) \
        .select("year", F.explode(F.sequence(F.lit(1), F.lit(4))).alias("quarter"))
    landed = landed_files.where(F.col("path").rlike(LANDED_INDEX)).select(
        F.regexp_extract("path", LANDED_INDEX, 1).cast("int").alias("year"),
        F.regexp_extract("path", LANDED_INDEX, 2).cast("int").alias("quarter"))
    missing = quarters.join(landed, ["year", "quarter"], "left_anti")
    return missing.select(
        F.col("year").cast("int").alias("year"), F.col("quarter").cast("int").alias("quarter"),
        F.format_string(INDEX_URL, "year", "quarter").alias("url"))


def workbook_path(cik: F.Column, accession: F.Column) -> F.Column:
    """The workbook's path under the archive root."""
    return F.format_string(WORKBOOK_PATH, cik, F.regexp_replace(accession, "-", ""))


def report_urls(found: DataFrame, landed_files: DataFrame) -> DataFrame:
    """One workbook per distinct ``(cik, accession)`` of ``found``
    (:func:`find_filings` rows), with its URL, archive-relative path and
    whether it has landed: ``cik, accession, url, path, landed``."""
    books = found.select("cik", "accession").distinct() \
        .withColumn("path", workbook_path(F.col("cik"), F.col("accession")))
    landed = landed_files.select("path", F.lit(True).alias("landed")).distinct()
    out = books.join(landed, "path", "left")
    return out.select("cik", "accession", F.concat(F.lit(ARCHIVE_ROOT), F.col("path")).alias("url"),
                      "path", F.coalesce("landed", F.lit(False)).alias("landed"))
