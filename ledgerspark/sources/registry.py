"""The company registry: flattening, JSON round trips and the company table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

COMPANY_COLUMNS = ["entry_pos", "ticker", "cik", "benchmark"]

# One registry record as it appears in the registry JSON object.
REGISTRY_RECORD = T.StructType([
    T.StructField("cik_str", T.LongType()),
    T.StructField("ticker", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("exchange", T.StringType()),
])

# The stored company table uses the registry's own field names, so the
# registry reader accepts it again.
COMPANY_TABLE_SCHEMA = T.StructType([
    T.StructField("entry_pos", T.LongType()),
    T.StructField("reg_key", T.StringType()),
    T.StructField("cik_str", T.LongType()),
    T.StructField("ticker", T.StringType()),
    T.StructField("exchange", T.StringType()),
])


def read_companies(registry: DataFrame) -> DataFrame:
    """One row per registry entry, in file order, with nothing trimmed,
    case-folded or de-duplicated: ``entry_pos, ticker, cik, benchmark``.

    ``exchange`` is the market index a company is measured against, hence the
    name ``benchmark``.
    """
    return registry.select(
        F.col("entry_pos").cast("bigint").alias("entry_pos"),
        F.col("ticker"),
        F.col("cik_str").cast("bigint").alias("cik"),
        F.col("exchange").alias("benchmark"),
    )


def read_registry_json(spark: SparkSession, path: str) -> DataFrame:
    """Flatten registry JSON objects (``{"0": {"cik_str": .., "ticker": ..}, ..}``)
    into registry rows, keeping each file's key order as ``entry_pos``.

    Each file is read whole so the object's key order survives; registry files
    are one object each, so the unit of work is one file.
    """
    raw = spark.read.text(path, wholetext=True)
    parsed = raw.select(F.from_json("value", T.MapType(T.StringType(), REGISTRY_RECORD)).alias("m"))
    flat = parsed.select(F.posexplode("m").alias("entry_pos", "reg_key", "rec"))
    return flat.select(
        F.col("entry_pos").cast("bigint").alias("entry_pos"),
        "reg_key",
        F.col("rec.cik_str").alias("cik_str"),
        F.col("rec.ticker").alias("ticker"),
        F.col("rec.title").alias("title"),
        F.col("rec.exchange").alias("exchange"),
    )


def write_companies(companies: DataFrame, path: str) -> None:
    """Replace the company table at ``path`` with ``companies`` as JSON Lines
    in registry form (``entry_pos, reg_key, cik_str, ticker, exchange``)."""
    out = companies.select(
        "entry_pos",
        F.col("entry_pos").cast("string").alias("reg_key"),
        F.col("cik").alias("cik_str"),
        "ticker",
        F.col("benchmark").alias("exchange"),
    )
    out.write.mode("overwrite").json(path)


def read_company_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a table written by :func:`write_companies` back as registry rows."""
    return spark.read.schema(COMPANY_TABLE_SCHEMA).json(path)
