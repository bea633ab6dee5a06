"""A worked two-report statement case, checked cell by cell.

Company 1001 files two annual reports; the second restates 2020 sales from
100 to 104. All names and numbers are made up for the test.
"""

import pytest

from ledgerspark.operators import forecast as fc
from ledgerspark.operators import growth as gr
from ledgerspark.operators import merge as mg
from ledgerspark.plans import statements as st

CIK = 1001
REPORTS = {
    # accession: (report year, [(row, [cells...])])
    "0000001001-21-000007": (2020, [
        (0, ["Consolidated Statements of Income - USD ($)", "12 Months Ended"]),
        (1, [None, "Dec. 31, 2020", "Dec. 31, 2019"]),
        (2, ["Income Statement [Abstract]"]),
        (3, ["Net sales", "100", "80"]),
        (4, ["Cost of sales", "60", "50"]),
        (5, ["Other expense", "-8", None]),
    ]),
    "0000001001-22-000005": (2021, [
        (0, ["Consolidated Statements of Income - USD ($)", "12 Months Ended"]),
        (1, [None, "Dec. 31, 2021", "Dec. 31, 2020"]),
        (2, ["Income Statement [Abstract]"]),
        (3, ["Net sales", "125", "104"]),
        (4, ["Cost of sales", "70", "61"]),
        (5, ["Other expense", "-10", "-8"]),
    ]),
}


def _path(accession):
    return f"edgar/data/{CIK}/{accession.replace('-', '')}/Financial_Report.xlsx"


@pytest.fixture(scope="module")
def tables(spark):
    sheets, cells, lines = [], [], []
    for n, (acc, (year, rows)) in enumerate(REPORTS.items()):
        path = _path(acc)
        sheets += [(path, CIK, 0, "Document and Entity Information", "ok"),
                   (path, CIK, 1, "Consolidated Statements of Oper", "ok")]
        cells += [(path, CIK, 0, 0, 0, "Document and Entity Information"),
                  (path, CIK, 0, 1, 1, f"Dec. 31, {year}")]
        for r, values in rows:
            cells += [(path, CIK, 1, r, c, v) for c, v in enumerate(values) if v is not None]
        lines.append((f"master{year + 1}QTR1.idx", n + 1,
                      f"{CIK}|ACME CORP|10-K|{year + 1}-02-19|edgar/data/{CIK}/{acc}.txt"))
    ws = spark.createDataFrame(sheets, "path string, cik bigint, sheet_idx int, sheet_name string, status string")
    sc = spark.createDataFrame(cells, "path string, cik bigint, sheet_idx int, row_idx int, col_idx int, text string")
    il = spark.createDataFrame(lines, "source_file string, line_no bigint, line string")
    return ws, sc, il


@pytest.fixture(scope="module")
def facts(tables):
    return st.extract_facts(*tables).facts.cache()


def _grid(df, value="amount"):
    return {(r["account"], r["fiscal_year"]): r[value] for r in df.collect()}


def test_labels_years_and_marker(facts):
    rows = facts.collect()
    assert {r["account"] for r in rows} == {"Net sales", "Cost of sales", "Other expense"}
    assert {r["fiscal_year"] for r in rows} == {2019, 2020, 2021}
    assert all(r["form"] == "10-K" for r in rows)
    assert len(rows) == 11


def test_formatted_statement_first_report_wins_and_zero_fills(facts):
    out = st.formatted_statement(facts)
    grid = _grid(out)
    assert grid[("Net sales", 2020)] == 100
    assert grid[("Other expense", 2019)] == 0
    filled = {(r["account"], r["fiscal_year"]) for r in out.where("is_filled").collect()}
    assert filled == {("Other expense", 2019)}
    lines = {r["account"]: r["line_no"] for r in out.collect()}
    assert lines == {"Net sales": 1, "Cost of sales": 2, "Other expense": 3}


def test_forecast_rounds_up_every_year(facts):
    out = st.forecast_statement(facts)
    grid = _grid(out)
    expected = {
        "Net sales": [80, 100, 125, 157, 197, 247, 309, 387],
        "Cost of sales": [50, 60, 70, 88, 110, 138, 173, 217],
        "Other expense": [0, -8, -10, -12, -15, -18, -22, -27],
    }
    for account, values in expected.items():
        assert [grid[(account, y)] for y in range(2019, 2027)] == values
    assert out.count() == 24
    assert out.where("is_forecast").count() == 15


def test_latest_report_wins_in_the_restated_statement(facts):
    out = st.statement_with_growth(facts)
    grid = _grid(out)
    assert grid[("Net sales", 2020)] == 104
    assert grid[("Growth rate", 2021)] == pytest.approx(125 / 104 - 1)
    assert grid[("Growth rate", 2019)] is None
    lines = {r["account"]: r["line_no"] for r in out.collect()}
    assert lines == {"Net sales": 1, "Growth rate": 2, "Cost of sales": 3, "Other expense": 4}


def test_merge_first_aligns_rows_by_position(facts):
    out = mg.merge_first(facts)
    grid = _grid(out)
    assert grid[("Net sales", 2020)] == 100 and grid[("Net sales", 2021)] == 125
    assert grid[("Other expense", 2019)] is None


def test_forecast_keeps_the_growth_factor_unrounded(spark):
    # 100 then 110 is growth 0.1 in doubles; 100 * 1.1 is just above 110.
    hist = spark.createDataFrame([(1, "Revenue", 1, 2020, 100.0), (1, "Revenue", 1, 2021, 110.0)],
                                 "cik bigint, account string, occurrence int, fiscal_year int, amount double")
    growth = gr.latest_growth(gr.growth_series(gr.revenue_series(hist)))
    seed = spark.createDataFrame([(1, "Other", 1, 2021, 100.0)],
                                 "cik bigint, account string, occurrence int, fiscal_year int, amount double")
    assert [r["amount"] for r in fc.forecast_accounts(seed, growth, 1).collect()] == [111.0]


@pytest.mark.parametrize("periods", [0, 1, 7])
def test_forecast_any_number_of_periods(spark, periods):
    hist = spark.createDataFrame([(1, "Revenue", 1, 2020, 10.0), (1, "Revenue", 1, 2021, 12.5)],
                                 "cik bigint, account string, occurrence int, fiscal_year int, amount double")
    growth = gr.latest_growth(gr.growth_series(gr.revenue_series(hist)))
    out = fc.forecast_accounts(hist, growth, periods).orderBy("fiscal_year").collect()
    assert [r["fiscal_year"] for r in out] == list(range(2022, 2022 + periods))
    assert [r["amount"] for r in out][:3] == [16.0, 20.0, 25.0][:periods]


def test_null_growth_gives_null_projection(spark):
    hist = spark.createDataFrame([(1, "Revenue", 1, 2021, 0.0), (1, "Revenue", 1, 2022, 5.0)],
                                 "cik bigint, account string, occurrence int, fiscal_year int, amount double")
    growth = gr.latest_growth(gr.growth_series(gr.revenue_series(hist)))
    assert [r["amount"] for r in fc.forecast_accounts(hist, growth, 2).collect()] == [None, None]
