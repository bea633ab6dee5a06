"""Access to the raw ingest tables by name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RAW_TABLES = ("registry", "index_lines", "workbook_sheets", "sheet_cells",
              "macro_obs", "price_bars", "price_events", "landed_files")


class Tables:
    """Lazily reads ``{root}/{name}.parquet`` for the raw ingest tables.

    Nothing is read until a table is used, and every read is a plain Parquet
    scan, so filters and column selections reach the file footers.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/{name}.parquet")

    def __getattr__(self, name: str) -> DataFrame:
        if name in RAW_TABLES:
            return self.read(name)
        raise AttributeError(name)
