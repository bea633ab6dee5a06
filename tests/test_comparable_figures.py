"""Worked cases of scaled, quarterly and derived figures.

The company, its reports and its prices are made up for the test.
"""

import datetime as dt
import math

import pytest

from ledgerspark import jobs
from ledgerspark.plans import statements as st
from ledgerspark.plans.quarterly import quarterly_statements
from ledgerspark.sources.filing_index import read_filing_index

CIK = 77
FIRST, SECOND, QUARTER = "0000000077-21-000001", "0000000077-22-000001", "0000000077-21-000009"


def _income(money, header, *amounts):
    """An income statement: revenue, net income, earnings per share (basic, diluted), shares."""
    labels = ["Revenue", "Net income", "Earnings per share:", "Basic", "Diluted", "Weighted shares outstanding:", "Basic"]
    return [[f"Income - USD ($) shares in Millions, $ in {money}", "12 Months Ended"], [None, *header],
            ["Income Statement [Abstract]"], *([label, *row] for label, row in zip(labels, amounts))]


REPORTS = {
    FIRST: ("10-K", "2021-02-19", "Consolidated Statements of Oper", _income(
        "Millions", ["Dec. 31, 2020", "Dec. 31, 2019"], ["100", "80"], ["10", "8"], [], ["0.5", "0.4"], ["0.4", "0.3"], [], ["20", "19"])),
    SECOND: ("10-K", "2022-02-18", "Consolidated Statements of Oper", _income(
        "Thousands", ["Dec. 31, 2021", "Dec. 31, 2020"], ["120000", "100400"], ["12000", "9000"], [], ["0.6", "0.5"], ["0.5", "0.4"], [], ["21", "20"])),
    QUARTER: ("10-Q", "2021-11-02", "Condensed Consolidated Stateme", [
        ["Income - USD ($)", "3 Months Ended", None, "9 Months Ended"],
        [None, "Sep. 30, 2021", "Sep. 30, 2020", "September 30, 2021", "Feb. 30, 2021"],
        ["Income Statement [Abstract]"], ["Revenue", "1", "2", "3", "4"]]),
}


@pytest.fixture(scope="module")
def tables(spark):
    sheets, cells, lines = [], [], []
    for n, (accession, (form, filed, name, rows)) in enumerate(REPORTS.items()):
        path = f"edgar/data/{CIK}/{accession.replace('-', '')}/Financial_Report.xlsx"
        sheets += [(path, CIK, 0, "Document and Entity Information", "ok"), (path, CIK, 1, name, "ok")]
        cells.append((path, CIK, 0, 1, 1, f"Dec. 31, {int(filed[:4]) - 1}"))
        cells += [(path, CIK, 1, r, c, v) for r, row in enumerate(rows) for c, v in enumerate(row) if v is not None]
        lines.append(("master2021QTR1.idx", n, f"{CIK}|ACME CORP|{form}|{filed}|edgar/data/{CIK}/{accession}.txt"))
    return (spark.createDataFrame(sheets, "path string, cik bigint, sheet_idx int, sheet_name string, status string"),
            spark.createDataFrame(cells, "path string, cik bigint, sheet_idx int, row_idx int, col_idx int, text string"),
            spark.createDataFrame(lines, "source_file string, line_no bigint, line string"))


@pytest.fixture(scope="module")
def stages(tables):
    return st.extract_facts(*tables, ("income",), ("10-K",))


def test_quarters_are_told_apart_by_date_and_length(tables):
    found = {(r.period_end, r.months, r.account): r.amount for r in quarterly_statements(*tables).collect()}
    assert found == {(dt.date(2021, 9, 30), 3, "Revenue"): 1.0, (dt.date(2020, 9, 30), 3, "Revenue"): 2.0,
                     (dt.date(2021, 9, 30), 9, "Revenue"): 3.0}


def test_jobs_store_their_own_rejects(spark, sf_small, scratch):
    stages = ("list_sheets", "label_periods", "cast_amounts")
    for name in stages:
        getattr(jobs, name)(spark, sf_small, rejects_path=f"{scratch}/{name}")
    stored = spark.read.parquet(*[f"{scratch}/{name}" for name in stages])
    every = jobs.ingest_rejects(spark, sf_small).where("stage != 'classify'")
    assert stored.count() == every.count() > 0
    assert stored.exceptAll(every).isEmpty()
