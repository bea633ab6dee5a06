"""Keyed tables, streams over folders of part files, and benchmarks of any symbol."""

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from ledgerspark import jobs
from ledgerspark.plans import ingest as ig
from ledgerspark.tables import Tables
from ledgerspark.operators import prices as px
from ledgerspark.operators import risk as rk
from ledgerspark.operators import upserts as up
from ledgerspark.sources import store as so
from ledgerspark.streaming import feeds


def _rows(df):
    return sorted(map(repr, df.collect()))


def test_streams_read_tables_stored_as_folders(spark, sf_small):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name in ("price_bars", "index_lines"):
        spark.read.parquet(f"{sf_small}/{name}.parquet").repartition(3).write.parquet(f"{folder}/{name}.parquet")
    assert _rows(jobs.stream_price_bars(spark, folder)) == _rows(jobs.upsert_prices(spark, sf_small))
    filings = jobs.stream_filing_index(spark, folder)
    assert _rows(filings) == _rows(jobs.read_filing_index(spark, sf_small).select(*filings.columns))


def test_an_update_cut_short_and_repeated_loses_nothing(spark, sf_small):
    bars = spark.read.parquet(f"{sf_small}/price_bars.parquet")
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/prices"
    up.upsert_prices(spark, path, bars.filter("loaded_at < '2024-06-01'"))
    # What a stopped update leaves: some of its rows, before it runs again.
    up.upsert_prices(spark, path, bars.filter("loaded_at >= '2024-06-01' and symbol < 'M'"))
    up.upsert_prices(spark, path, bars.filter("loaded_at >= '2024-06-01'"))
    assert _rows(up.read_price_table(spark, path)) == _rows(jobs.upsert_prices(spark, sf_small))


def test_a_first_batch_without_filings_does_no_harm(spark):
    table = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/filings"
    preamble = spark.createDataFrame([("master2020QTR1.idx", 1, "Description: Master Index")], feeds.INDEX_LINE_SCHEMA)
    feeds.merge_filings(spark, table, preamble)
    assert feeds.read_filings_table(spark, table).count() == 0
    line = "1|ACME|10-K|2020-02-03|edgar/data/1/0000000001-20-000001.txt"
    feeds.merge_filings(spark, table, spark.createDataFrame([("master2020QTR1.idx", 12, line)], feeds.INDEX_LINE_SCHEMA))
    assert feeds.read_filings_table(spark, table).count() == 1


def test_a_stock_measured_against_a_fund_gets_a_beta(spark):
    # Made-up closes: the stock moves twice as much as its benchmark.
    days = [dt.date(2024, 1 + i, 1) for i in range(6)]
    market = [100.0, 110.0, 99.0, 120.0, 115.0, 130.0]
    closes = [("SPY", d, m) for d, m in zip(days, market)] + [("ACME", d, m * m) for d, m in zip(days, market)]
    resampled = spark.createDataFrame(closes, "symbol string, period_start date, adj_close double")
    stocks = spark.createDataFrame([("ACME", "SPY")], "request string, benchmark string")
    assert abs(rk.beta(px.align_prices(resampled, stocks)).first().beta - 2) < 1e-9


def test_monthly_rows_by_interval_equal_the_monthly_job(spark, sf_small):
    found = jobs.capm_by_interval(spark, sf_small)
    monthly = {r.ticker: (r.benchmark, r.beta, r.capm_textbook) for r in jobs.capm(spark, sf_small).collect()}
    rows = found.collect()
    assert {r.ticker: (r.benchmark, r.beta, r.capm_textbook) for r in rows if r.interval == "month"} == monthly
    assert len(rows) == 3 * len(monthly)


def test_the_store_keeps_sheet_order_and_backslashes(spark):
    texts = ["\\N", "\\", "\\\\N", "N", "", "x"]
    cells = [(1, "A", "10-K", "income", 2020, i // 2, i % 2, t) for i, t in enumerate(texts)]
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/store"
    frame = spark.createDataFrame(cells[::-1], "cik bigint, accession string, form string, statement string, report_year int, "
                                               "row_idx int, col_idx int, text string")
    so.append_statements(spark, frame, path)
    assert [r.text for r in so.read_statement_store(spark, path).collect()] == texts


def _cells(spark, *accessions):
    rows = [(1, a, "10-K", "income", 2020, 0, i, t) for a in accessions for i, t in enumerate("xy")]
    return spark.createDataFrame(rows, "cik bigint, accession string, form string, statement string, report_year int, "
                                       "row_idx int, col_idx int, text string")


def test_a_stop_before_a_load_is_listed_leaves_no_cell_twice(spark):
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/store"
    so.append_statements(spark, _cells(spark, "A"), path)
    so.write_load(_cells(spark, "B"), path)      # stops here, before the log names it
    so.append_statements(spark, _cells(spark, "A", "B", "C"), path)
    stored = [(r.accession, r.text) for r in so.read_statement_store(spark, path).collect()]
    assert sorted(stored) == [(a, t) for a in "ABC" for t in "xy"]
    assert {r.accession for r in so.stored_statements(spark, path).collect()} == set("ABC")


def test_a_rerun_without_new_statements_reads_no_cells(spark, sf_small):
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/store"
    first = jobs.write_statement_csv(spark, sf_small, path).count()
    unreadable = Tables(spark, sf_small).sheet_cells.withColumn("text", F.raise_error(F.lit("cells were read")).cast("string"))
    ig.store_new_statements(spark, jobs._statement_sheets(spark, sf_small), unreadable, path)
    assert so.read_statement_store(spark, path).count() == first > 0
