"""The work of one task doesn't grow with the tables. All companies, prices and amounts are made up for the test."""

import datetime as dt
import math
import re
import statistics

import pytest
from pyspark.sql import functions as F

from ledgerspark import session
from ledgerspark.operators import merge as mg
from ledgerspark.operators.sheets import rows_with_report_year
from ledgerspark.plans import quarterly as qt
from ledgerspark.plans.filing_reactions import reactions


def _plan(df) -> str:
    return df._jdf.queryExecution().sparkPlan().toString()


def test_cells_that_shrink_when_shuffled_are_still_shared_by_their_number(spark, monkeypatch):
    monkeypatch.setattr(session, "ROWS_PER_TASK", 100)
    cells = spark.range(4000).selectExpr("concat('book', id div 10) path", "0 sheet_idx", "CAST(id % 5 AS int) row_idx",
                                         "CAST(id % 10 div 5 AS int) col_idx", "'Dec. 31, 2020' text")
    sheets = spark.range(400).selectExpr("concat('book', id) path", "0 sheet_idx", "id cik", "'income' statement")
    rows = rows_with_report_year(sheets, cells)
    assert rows.where("report_year = 2020 AND size(cells) = 2").count() == rows.count() == 2000
    assert rows.select(F.spark_partition_id()).distinct().count() > 20


def test_stored_quarterly_figures_are_not_copied_to_every_task(spark):
    path = "edgar/data/1/000000000121000001/Financial_Report.xlsx"
    books = spark.createDataFrame([(path, 1, 1, "Consolidated Statements of Oper", "ok")],
                                  "path string, cik long, sheet_idx int, sheet_name string, status string")
    cells = spark.createDataFrame([(path, 1, r, c, text) for r, c, text in (
        (0, 0, "Operations"), (0, 1, "3 Months Ended"), (1, 1, "Mar. 31, 2021"), (2, 0, "Revenue"), (2, 1, "5"))],
        "path string, sheet_idx int, row_idx int, col_idx int, text string")
    filings = spark.createDataFrame([(1, "0000000001-21-000001", "10-Q", dt.date(2021, 5, 1))],
                                    "cik long, accession string, form string, filed date")
    found = qt.period_figures(books, cells, filings, "10-Q", ("income",))
    assert [(r.account, r.months, r.amount) for r in found.collect()] == [("Revenue", 3, 5.0)]
    assert "BroadcastHashJoin" not in _plan(found)


@pytest.mark.parametrize("days", [1, 2])
def test_betas_are_found_only_for_the_days_asked_for(spark, days):
    stock = [10.0, 11.0, None, 12.0, 11.5, 12.5, 13.0, 12.0]
    market = [100.0, 101.0, 103.0, 102.0, 104.0, 103.0, 105.0, 106.0]
    first, window = dt.date(2024, 1, 1), 4
    calendar = spark.createDataFrame([("A", first + dt.timedelta(2 * i), s, m) for i, (s, m) in enumerate(zip(stock, market))],
                                     "ticker string, period_start date, stock_close double, market_close double")
    dates = spark.createDataFrame([("A", first + dt.timedelta(k)) for k in (0, 1, 9, 10, 11, 40)], "ticker string, filed date")
    found = reactions(calendar, dates, days, window)
    assert not re.search(r"RowFrame, -\d+, currentrow", _plan(found))

    def log(x, i, j):
        return math.log(x[j] / x[i]) if x[i] and x[j] else None

    rows = {(r.filed - first).days: r for r in found.collect()}
    assert sorted(rows) == [1, 9, 10, 11]
    for k, at in ((1, 0), (9, 4), (10, 4), (11, 5)):
        r = rows[k]
        assert (r.start_date, r.end_date) == (first + dt.timedelta(2 * at), first + dt.timedelta(2 * (at + days)))
        assert (r.stock_return, r.market_return) == (pytest.approx(log(stock, at, at + days)), pytest.approx(log(market, at, at + days)))
        past = [(log(stock, i - 1, i), log(market, i - 1, i)) for i in range(max(1, at - window + 1), at + 1)]
        pairs = [(s, m) for s, m in past if s is not None]
        assert r.n_returns == len(pairs)
        beta = statistics.covariance(*zip(*pairs)) / statistics.variance(m for _, m in past) if len(pairs) > 1 else None
        assert r.beta == (beta and pytest.approx(beta))


def test_facts_are_sorted_once_to_merge_them_and_shared_by_their_number(spark, monkeypatch):
    facts = session.materialize(spark.range(6000).selectExpr(
        "id div 30 cik", "'10-K' form", "'income' statement", "2020 + CAST(id % 3 AS int) report_year", "concat('a', id % 3) accession",
        "CAST(id % 10 AS int) row_idx", "concat('line ', id % 10) account", "1 occurrence", "2020 + CAST(id % 3 AS int) fiscal_year", "1.0D amount"))
    monkeypatch.setattr(session, "ROWS_PER_TASK", 100)
    labels = mg.merged_labels(facts)
    plan = _plan(labels)
    assert not re.search(r"Aggregate[^\n]*collect_list\([^)]*amount", plan)
    assert re.search(r" HashAggregate\(keys=\[[^]]*fiscal_year[^]]*\], functions=\[\]", plan)
    assert len(re.findall(r"hashpartitioning\([^\n]*, 60\), REPARTITION_BY_NUM", plan)) >= 3
    assert labels.where("size(cells) = 3 AND size(years) = 3").count() == 2000


def test_odd_facts_keep_all_their_cells_when_merged(spark):
    facts = spark.createDataFrame([
        (1, "10-K", "income", 2020, "A", r, name, 1, year, amount) for r, name, year, amount in (
            (3, "Tax", 2020, 1.0), (3, "Tax", 2020, 1.0), (None, "Tax", 2019, 2.0), (2, None, 2020, None), (4, "Fees", None, 5.0))
    ] + [(1, None, "income", 2020, "A", 1, "Tax", 1, 2020, 9.0), (None, "10-K", "income", 2020, "A", 1, "Tax", 1, 2020, 9.0)],
        "cik long, form string, statement string, report_year int, accession string, row_idx int, account string, "
        "occurrence int, fiscal_year int, amount double")
    found = mg.merge_statements(facts).where("amount IS NOT NULL")
    assert sorted((r.line_no, r.account, r.fiscal_year, r.amount) for r in found.collect()) == [
        (2, "Tax", 2019, 2.0), (2, "Tax", 2020, 1.0), (2, "Tax", 2020, 1.0)]
