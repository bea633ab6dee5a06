"""Streaming ingest of landed files into keyed current-value tables.

Each stream reads a folder of landed Parquet files and applies every
micro-batch with a keyed merge. The merge is idempotent, so a batch that is
replayed after a failure (Structured Streaming replays the last uncommitted
batch from its checkpoint) changes nothing, and progress in the checkpoint
means no landed file is read twice. Late rows carry no special handling:
the merge decides by the row's own ordering, not by arrival time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ledgerspark.operators.upserts import upsert_prices
from ledgerspark.sources.filing_index import FILING_COLUMNS, parse_index_lines
from ledgerspark.sources.keyed import merge_into, read_keyed

PRICE_BAR_SCHEMA = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("price_date", T.DateType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("adj_close", T.DoubleType()),
    T.StructField("volume", T.LongType()),
    T.StructField("loaded_at", T.TimestampType()),
])

INDEX_LINE_SCHEMA = T.StructType([
    T.StructField("source_file", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

FILING_KEY = ["cik", "accession"]
FILING_PARTITION = "accession_year"


def _start(stream: DataFrame, apply, checkpoint: str, once: bool) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="1 minute")
    return writer.start()


def _reader(spark: SparkSession, schema: T.StructType, files: str | None, max_files: int | None):
    reader = spark.readStream.schema(schema)
    if files:
        reader = reader.option("pathGlobFilter", files)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader


def stream_price_bars(spark: SparkSession, source: str, table: str, checkpoint: str,
                      once: bool = True, max_files: int | None = None,
                      files: str | None = None) -> StreamingQuery:
    """Apply price deliveries landing in the folder ``source`` (only files
    whose names match the glob ``files``, when given) to the price table at
    ``table``. ``once`` processes what has landed and stops; otherwise the
    stream keeps running, one micro-batch a minute."""
    stream = _reader(spark, PRICE_BAR_SCHEMA, files, max_files).parquet(source)

    def apply(batch: DataFrame, batch_id: int) -> None:
        upsert_prices(batch.sparkSession, table, batch)

    return _start(stream, apply, checkpoint, once)


def filing_rows(index_lines: DataFrame) -> DataFrame:
    """Filing candidates in table form: the filing columns plus the order
    key that decides which copy wins, and the two-digit year in the accession."""
    parsed = parse_index_lines(index_lines)
    return parsed.select(*FILING_COLUMNS, "file_order",
                         F.expr("try_cast(substring(accession, 12, 2) AS int)").alias(FILING_PARTITION))


def merge_filings(spark: SparkSession, table: str, index_lines: DataFrame) -> None:
    """Merge parsed index lines into the filings table at ``table``; per
    filing the copy from the earliest index file and lowest line wins."""
    merge_into(table, filing_rows(index_lines), FILING_KEY, lambda: F.col("file_order"),
               FILING_PARTITION, pick="min")


def read_filings_table(spark: SparkSession, table: str) -> DataFrame:
    schema = filing_rows(spark.createDataFrame([], INDEX_LINE_SCHEMA)).schema
    return read_keyed(spark, table, schema, FILING_KEY, lambda: F.col("file_order"), FILING_COLUMNS, pick="min")


def stream_filing_index(spark: SparkSession, source: str, table: str, checkpoint: str,
                        once: bool = True, max_files: int | None = None,
                        files: str | None = None) -> StreamingQuery:
    """Keep the de-duplicated filings table at ``table`` up to date with index
    lines landing in the folder ``source`` (files matching ``files``)."""
    stream = _reader(spark, INDEX_LINE_SCHEMA, files, max_files).parquet(source)

    def apply(batch: DataFrame, batch_id: int) -> None:
        merge_filings(batch.sparkSession, table, batch)

    return _start(stream, apply, checkpoint, once)
