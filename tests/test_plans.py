"""Physical plans stay JVM-side, keep work partitioned and read raw cells once."""

import re

import pytest

from pyspark.sql import functions as F

from ledgerspark import jobs
from ledgerspark.operators import prices as px
from ledgerspark.operators.sheets import cells_with_report_year, chosen_sheets
from ledgerspark.plans import quarterly as qt
from ledgerspark.plans import statements as st
from ledgerspark.tables import Tables

PYTHON_NODES = re.compile(r"BatchEvalPython|ArrowEvalPython|MapInPandas|FlatMapGroupsInPandas|PythonUDF")

PARTITIONED = ["forecast_statement", "formatted_statement", "statement_with_growth",
               "merge_statements", "label_periods", "read_filing_index", "align_prices", "beta",
               "report_urls", "read_prices", "resample_prices", "log_returns"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", PARTITIONED)
def test_no_python_and_no_single_partition_exchange(spark, sf_small, name):
    plan = _plan(getattr(jobs, name)(spark, sf_small))
    assert not PYTHON_NODES.search(plan)
    assert "SinglePartition" not in plan


def test_flagship_reads_the_raw_cells_only_into_its_checkpoint(spark, sf_small):
    plan = _plan(jobs.forecast_statement(spark, sf_small))
    assert "sheet_cells.parquet" not in plan
    assert "index_lines.parquet" not in plan


def test_extraction_shuffles_the_cells_once(spark, sf_small):
    from ledgerspark.plans import statements as st
    from ledgerspark.tables import Tables
    facts = st.extract_from_tables(Tables(spark, sf_small)).labelled
    plan = _plan(facts)
    # The chosen sheets are checkpointed; the cells (report-year header
    # rows included) are scanned once and shuffled once by workbook, every
    # window reusing that layout. Ancestors of the scan print above it.
    assert plan.count("sheet_cells.parquet") == 1
    above_scan = plan[:plan.index("FileScan parquet [path")]
    assert above_scan.count("Exchange ") == 1
    assert "Exchange hashpartitioning(path#" in above_scan


def test_price_filters_reach_the_scan(spark, sf_small):
    plan = _plan(jobs.lookback_window(spark, sf_small))
    assert re.search(r"PushedFilters: \[[^\]]*GreaterThanOrEqual\(price_date", plan) or \
        "price_date" in plan.split("PushedFilters")[1][:400]


def _above_cells(df) -> str:
    """What the plan does with the raw cells after reading them."""
    plan = _plan(df)
    return plan[:plan.index("FileScan parquet [path")]


@pytest.fixture()
def plain_shuffles(spark):
    """Every join shuffles, and every shuffle keeps all its partitions."""
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield
    for key, value in before.items():
        spark.conf.set(key, value)


def test_note_sheets_behind_the_statements_are_not_read(spark, sf_small):
    t = Tables(spark, sf_small)
    sheets = chosen_sheets(t.workbook_sheets)
    last = sheets.agg(F.max("sheet_idx")).first()[0]
    assert t.sheet_cells.where(F.col("sheet_idx") > last).count() > 0
    pushed = re.search(r"PushedFilters: \[([^]]*\])", _plan(cells_with_report_year(sheets, t.sheet_cells).select("text", "path")))
    assert re.search(r"In\(sheet_idx, \[0,[0-9,]*\b%d\]" % last, pushed[1])


def test_extraction_sorts_only_the_cells_it_needs(spark, sf_small, plain_shuffles):
    steps = _above_cells(st.extract_from_tables(Tables(spark, sf_small)).facts)
    # Once as cells and once as rows; a grouping into lists would sort them again.
    assert steps.count("Sort [") == 2
    assert "Aggregate" not in steps
    assert "array_contains(numbers" in steps[steps.rindex("Sort ["):]


def test_quarterly_figures_shuffle_the_cells_once(spark, sf_small, plain_shuffles):
    sheets = spark.createDataFrame([], "path string, sheet_idx int, cik long, accession string, filed date, statement string, priority int")
    plan = _plan(qt.dated_figures(sheets, Tables(spark, sf_small).sheet_cells))
    above_scan = plan[:plan.index("FileScan parquet [path")]
    assert plan.count("FileScan parquet [path") == above_scan.count("Exchange ") == 1


def test_dated_figures_are_sorted_once(spark, sf_small, plain_shuffles):
    sheets = spark.createDataFrame([], "path string, sheet_idx int, cik long, accession string, filed date, statement string, priority int")
    figures = qt.dated_figures(sheets, Tables(spark, sf_small).sheet_cells).drop("measure", "scale")
    # After the two sorts that read the sheets.
    assert _above_cells(figures).count("Sort [") == 3


def test_stocks_that_share_a_benchmark_are_joined_by_many_tasks(spark, plain_shuffles):
    closes = spark.sql("SELECT '^IDX0' AS symbol, explode(sequence(date'2024-01-01', date'2024-06-01', interval 1 month)) AS period_start, "
                       "1.0D AS adj_close")
    stocks = spark.range(2000).selectExpr("concat('S', id) AS ticker", "'^IDX0' AS benchmark")
    found = px.benchmark_closes(closes, stocks)
    assert found.count() == 6 * 2000
    assert found.select(F.spark_partition_id()).distinct().count() > 3
