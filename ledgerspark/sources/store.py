"""The statement store and the published statement tables.

The store keeps the raw cells of every extracted statement sheet as CSV, one folder
per load, partitioned by form, statement and report year, and only ever gains loads.
Beside each load lies a short list of its statements, so that a later run knows what
is stored without reading cells or listing their files.

The published tables keep numeric facts as Parquet in a fixed number of buckets by
company. Republishing some company statements rewrites the buckets they are in.

Both have a log that names the folders that count (:mod:`ledgerspark.sources.commits`).
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerspark.sources.commits import latest, new_name, update

STORE_PARTITIONS = ["form", "statement", "report_year"]
LOAD = "load"   # one name per append
STATEMENT_KEY = ["cik", "form", "statement", "accession"]
STORE_COLUMNS = ["cik", "accession", "form", "statement", "report_year", "row_idx", "col_idx", "text"]

# Columns held inside the CSV files; the partition columns come from the paths.
STORE_FILE_SCHEMA = T.StructType([
    T.StructField("cik", T.LongType()),
    T.StructField("accession", T.StringType()),
    T.StructField("row_idx", T.IntegerType()),
    T.StructField("col_idx", T.IntegerType()),
    T.StructField("text", T.StringType()),
])
STORE_SCHEMA = T.StructType(STORE_FILE_SCHEMA.fields + [
    T.StructField("form", T.StringType()),
    T.StructField("statement", T.StringType()),
    T.StructField("report_year", T.IntegerType()),
    T.StructField(LOAD, T.StringType()),
])

STATEMENT_LISTS = "_statements"   # one list per load
LISTED_SCHEMA = "cik bigint, form string, statement string, accession string"

# CSV settings that keep text exact: every value quoted, white space kept,
# embedded quotes doubled, line breaks inside quotes allowed, UTF-8. A NULL
# is written as the marker \N and an empty text as "", so the two stay
# apart when read back; a text that starts with a backslash gets one more.
NULL_MARKER = "\\N"
CSV_OPTIONS = {
    "header": "true",
    "quoteAll": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "nullValue": NULL_MARKER,
    "mode": "FAILFAST",
}
CSV_WRITE_OPTIONS = {**CSV_OPTIONS, "emptyValue": '""'}
CSV_READ_OPTIONS = {**CSV_OPTIONS, "emptyValue": ""}

COMPANY_STATEMENT = ["cik", "form", "statement"]
BUCKETS = 64
FACT_COLUMNS = ["cik", "accession", "form", "statement", "report_year", "row_idx", "account",
                "occurrence", "fiscal_year", "amount"]
FACT_SCHEMA = T.StructType([
    T.StructField("accession", T.StringType()),
    T.StructField("report_year", T.IntegerType()),
    T.StructField("row_idx", T.IntegerType()),
    T.StructField("account", T.StringType()),
    T.StructField("occurrence", T.IntegerType()),
    T.StructField("fiscal_year", T.IntegerType()),
    T.StructField("amount", T.DoubleType()),
    T.StructField("form", T.StringType()),
    T.StructField("statement", T.StringType()),
    T.StructField("cik", T.LongType()),
    T.StructField("bucket", T.IntegerType()),
])


def null_safe_key_join(left: DataFrame, right: DataFrame, keys: list[str], how: str) -> DataFrame:
    """Join on ``keys`` treating NULL as equal to NULL (a missing form is a key
    value of its own)."""
    r = right.select(*[F.col(k).alias(f"__{k}") for k in keys])
    cond = reduce(lambda a, b: a & b, [left[k].eqNullSafe(r[f"__{k}"]) for k in keys])
    return left.join(r, cond, how)


def _read_cells(spark: SparkSession, path: str, loads: list[str]) -> DataFrame:
    if not loads:
        return spark.createDataFrame([], STORE_SCHEMA)
    folders = [f"{path}/{LOAD}={load}" for load in loads]
    df = spark.read.schema(STORE_SCHEMA).options(**CSV_READ_OPTIONS).option("basePath", path).csv(folders)
    return df.withColumn("text", F.regexp_replace("text", r"^\\", ""))


def read_statement_store(spark: SparkSession, path: str) -> DataFrame:
    """Every stored cell, with form, statement and report year taken from the
    storage paths: ``cik, accession, form, statement, report_year, row_idx,
    col_idx, text``. Filters on the partition columns prune folders."""
    return _read_cells(spark, path, latest(spark, path)[1].get("loads", [])).select(*STORE_COLUMNS)


def _statements_of(spark: SparkSession, path: str, loads: list[str]) -> DataFrame | None:
    lists = [f"{path}/{STATEMENT_LISTS}/{load}" for load in loads]
    return spark.read.schema(LISTED_SCHEMA).parquet(*lists) if lists else None


def stored_statements(spark: SparkSession, path: str) -> DataFrame | None:
    """The ``(cik, form, statement, accession)`` already stored, or None when
    there are none. Only the loads' lists are read."""
    return _statements_of(spark, path, latest(spark, path)[1].get("loads", []))


def pending_statements(statements: DataFrame, stored: DataFrame | None) -> DataFrame:
    """The rows of ``statements``, chosen sheets or their cells, whose statement is
    not yet in the store (``stored`` from :func:`stored_statements`)."""
    if stored is None:
        return statements
    return null_safe_key_join(statements, stored, STATEMENT_KEY, "left_anti")


def write_load(cells: DataFrame, path: str) -> str:
    """Write cells as a new load, which counts once the log names it.

    Rows are shuffled by statement (not by folder, since one form and year
    can hold most of the data), so every task writes whole statements and a
    busy folder is written by many tasks at once. Each statement's cells are
    stored, and so read back, in the order of its sheet.
    """
    spark, load = cells.sparkSession, new_name()
    exact = F.when(F.col("text").startswith("\\"), F.concat(F.lit("\\"), "text")).otherwise(F.col("text"))
    out = cells.select(*STORE_COLUMNS).withColumn("text", exact).repartition(*STATEMENT_KEY) \
        .sortWithinPartitions(*STORE_PARTITIONS, "cik", "accession", "row_idx", "col_idx")
    out.select("cik", "accession", "row_idx", "col_idx", "text", *STORE_PARTITIONS) \
        .write.partitionBy(*STORE_PARTITIONS).options(**CSV_WRITE_OPTIONS).csv(f"{path}/{LOAD}={load}")
    _read_cells(spark, path, [load]).select(*STATEMENT_KEY).distinct() \
        .write.parquet(f"{path}/{STATEMENT_LISTS}/{load}")
    return load


def append_load(spark: SparkSession, path: str, new_cells: Callable[[DataFrame | None], DataFrame | None]) -> None:
    """Append what ``new_cells`` makes of the stored statements; None appends nothing.

    If another writer appended in the meantime, ``new_cells`` is called again with
    its statements among the stored ones, so no statement is stored twice.
    """
    def change(content: dict) -> dict | None:
        loads = content.get("loads", [])
        cells = new_cells(_statements_of(spark, path, loads))
        if cells is None:
            return None
        load = write_load(cells, path)
        return None if _statements_of(spark, path, [load]).isEmpty() else {"loads": [*loads, load]}

    update(spark, path, change)


def append_statements(spark: SparkSession, cells: DataFrame, path: str) -> None:
    """Append the cells of statements not yet stored; earlier content is never
    rewritten, so a second run with the same input adds nothing."""
    append_load(spark, path, lambda stored: pending_statements(cells, stored))


def publish_facts(facts: DataFrame, path: str, buckets: int = BUCKETS) -> None:
    """Replace each ``(cik, form, statement)`` present in ``facts`` in the
    published table at ``path``; other company statements are untouched.

    New rows and what remains of their buckets go to new folders, and all of them
    take effect at once. Spark splits large buckets over several tasks. ``buckets``
    counts when the table is created and stays as it is.
    """
    spark = facts.sparkSession

    def write(rows: DataFrame, folder: str) -> None:
        rows.select(*[f.name for f in FACT_SCHEMA.fields]).hint("rebalance", "bucket") \
            .sortWithinPartitions("bucket", *COMPANY_STATEMENT, "accession") \
            .write.mode("append").partitionBy("bucket").parquet(f"{path}/{folder}")

    def change(content: dict) -> dict:
        n, folders = content.get("buckets", buckets), content.get("folders", {})
        folder = f"version={new_name()}"
        write(facts.withColumn("bucket", F.pmod(F.xxhash64("cik"), F.lit(n)).cast("int")), folder)
        new = spark.read.schema(FACT_SCHEMA).parquet(f"{path}/{folder}")
        touched = [str(row[0]) for row in new.select("bucket").distinct().collect()]
        earlier = _read_buckets(spark, path, {b: folders[b] for b in touched if b in folders})
        write(null_safe_key_join(earlier, new.select(*COMPANY_STATEMENT).distinct(), COMPANY_STATEMENT, "left_anti"), folder)
        return {"buckets": n, "folders": folders | {b: folder for b in touched}}

    update(spark, path, change)


def _read_buckets(spark: SparkSession, path: str, folders: dict[str, str]) -> DataFrame:
    if not folders:
        return spark.createDataFrame([], FACT_SCHEMA)
    return spark.read.schema(FACT_SCHEMA).option("basePath", path) \
        .parquet(*[f"{path}/{folder}/bucket={bucket}" for bucket, folder in sorted(folders.items())])


def read_published_facts(spark: SparkSession, path: str) -> DataFrame:
    """The published facts as of the last publication. Rows lie in the order of
    companies, so that filters on ``cik`` skip most of a file."""
    return _read_buckets(spark, path, latest(spark, path)[1].get("folders", {})).select(*FACT_COLUMNS)
