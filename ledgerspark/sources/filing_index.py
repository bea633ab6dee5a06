"""The quarterly master filing index: raw lines to one row per filing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.functions.text import strip_spaces

FILING_COLUMNS = ["cik", "accession", "company_name", "form", "filed", "source_file"]

# A filing line: cik|company name|form|YYYY-MM-DD|edgar/data/<digits>/<accession>.txt
FILING_LINE = (r"^([0-9]+)\|([^|]*)\|([^|]*)\|([0-9]{4}-[0-9]{2}-[0-9]{2})"
               r"\|(edgar/data/[0-9]+/([^|/]+)\.txt)$")
# Index file names carry the year and quarter they cover.
INDEX_FILE = r"master([0-9]{4})QTR([1-4])"


def read_index_text(spark: SparkSession, path: str) -> DataFrame:
    """Read raw index files into ``source_file, line_no, line`` rows.

    Each file is read whole so line order is kept (``line_no`` from 1).
    Files that are not valid UTF-8 are decoded as ISO-8859-1, so one bad byte
    does not lose a file's filings.
    """
    raw = spark.read.format("binaryFile").load(path)
    text = F.when(F.is_valid_utf8(F.col("content").cast("string")),
                  F.col("content").cast("string")) \
        .otherwise(F.decode(F.col("content"), "ISO-8859-1"))
    lines = raw.select(
        F.regexp_extract("path", r"([^/]+)$", 1).alias("source_file"),
        F.posexplode(F.split(text, r"\r?\n")).alias("pos", "line"),
    )
    return lines.select("source_file", (F.col("pos") + 1).cast("bigint").alias("line_no"), "line")


def parse_index_lines(index_lines: DataFrame) -> DataFrame:
    """Filing candidates from raw lines, with the (year, quarter, line_no) order
    key that decides which copy of a repeated filing wins.

    Preamble, header, rule, empty and truncated lines, and lines with an
    invalid date or a non-numeric CIK, are dropped.
    """
    line = strip_spaces(F.col("line"))

    def part(i: int):
        return F.regexp_extract(line, FILING_LINE, i)

    filed = F.to_date(F.try_to_timestamp(part(4), F.lit("yyyy-MM-dd")))
    year = F.regexp_extract("source_file", INDEX_FILE, 1)
    quarter = F.regexp_extract("source_file", INDEX_FILE, 2)
    parsed = index_lines.where(line.rlike(FILING_LINE)).select(
        part(1).try_cast("bigint").alias("cik"),
        part(6).alias("accession"),
        part(2).alias("company_name"),
        part(3).alias("form"),
        filed.alias("filed"),
        F.col("source_file"),
        F.struct(
            F.coalesce(F.when(year != "", year.cast("int")), F.lit(2 ** 31 - 1)).alias("year"),
            F.coalesce(F.when(quarter != "", quarter.cast("int")), F.lit(9)).alias("quarter"),
            F.col("source_file").alias("file"),
            F.col("line_no").alias("line_no"),
        ).alias("file_order"),
    )
    return parsed.where(F.col("cik").isNotNull() & F.col("filed").isNotNull())


def pick_first_copy(candidates: DataFrame) -> DataFrame:
    """One row per (cik, accession): the copy from the earliest index file and
    lowest line. Partial aggregation collapses repeats before the shuffle."""
    best = candidates.groupBy("cik", "accession").agg(
        F.min_by(F.struct("company_name", "form", "filed", "source_file"), "file_order").alias("b"),
    )
    return best.select("cik", "accession", "b.company_name", "b.form", "b.filed", "b.source_file")


def read_filing_index(index_lines: DataFrame) -> DataFrame:
    """Parse every index line once into one row per filing:
    ``cik, accession, company_name, form, filed, source_file``."""
    return pick_first_copy(parse_index_lines(index_lines))
