"""Edge cases of header rows, merges and growth on small made-up statements."""

import pytest

from ledgerspark.operators import growth as gr
from ledgerspark.operators import merge as mg
from ledgerspark.plans import statements as st

CELLS = "path string, cik bigint, sheet_idx int, row_idx int, col_idx int, text string"
SHEETS = "path string, cik bigint, sheet_idx int, sheet_name string, status string"
LINES = "source_file string, line_no bigint, line string"


def build(spark, reports, cik=2002, sheet_name="CONSOLIDATED STATEMENTS OF OPER"):
    """Tables for one company; ``reports`` maps a sequence number to
    (report year, rows), each row a list of cell texts (None for no cell)."""
    sheets, cells, lines = [], [], []
    for seq, (year, rows) in reports.items():
        acc = f"{cik:010d}-{(year + 1) % 100:02d}-{seq:06d}"
        path = f"edgar/data/{cik}/{acc.replace('-', '')}/Financial_Report.xlsx"
        sheets += [(path, cik, 0, "Document and Entity Information", "ok"), (path, cik, 1, sheet_name, "ok")]
        cells.append((path, cik, 0, 1, 1, f"Dec. 31, {year}"))
        for r, values in enumerate(rows):
            cells += [(path, cik, 1, r, c, v) for c, v in enumerate(values) if v is not None]
        lines.append(("master2030QTR1.idx", seq, f"{cik}|B CO|10-K|{year + 1}-03-01|edgar/data/{cik}/{acc}.txt"))
    return (spark.createDataFrame(sheets, SHEETS), spark.createDataFrame(cells, CELLS),
            spark.createDataFrame(lines, LINES))


def facts_of(spark, reports, **kw):
    return st.extract_facts(*build(spark, reports, **kw))


def test_years_from_the_title_row_when_row_one_is_data(spark):
    rows = [["Income - USD ($) 12 Months Ended Dec. 31, 2021", "Dec. 31, 2021", "Dec. 31, 2020"],
            ["Revenue", "2019", "1800"],
            ["Cost", "5", "4"]]
    facts = facts_of(spark, {1: (2021, rows)}).facts.collect()
    got = {(r["account"], r["fiscal_year"]): r["amount"] for r in facts}
    assert got == {("Revenue", 2021): 2019.0, ("Revenue", 2020): 1800.0,
                   ("Cost", 2021): 5.0, ("Cost", 2020): 4.0}


def test_yearless_column_is_dropped_and_repeated_year_drops_the_sheet(spark):
    yearless = [["Income", "12 Months Ended"], [None, "Dec. 31, 2021", "Total"], ["Revenue", "10", "10"]]
    stages = facts_of(spark, {1: (2021, yearless)})
    assert [r["fiscal_year"] for r in stages.facts.collect()] == [2021]
    assert stages.annotated.where("col_idx = 2 AND fiscal_year IS NULL").count() > 0
    twice = [["Income", "3 Months Ended"], [None, "Dec. 31, 2021", "Sep. 30, 2021"], ["Revenue", "10", "9"]]
    assert facts_of(spark, {1: (2021, twice)}).facts.count() == 0


def test_repeated_labels_count_occurrences(spark):
    rows = [["Income", "12 Months Ended"], [None, "Dec. 31, 2021"], ["Earnings per share"],
            ["Basic", "1.5"], ["Diluted", "1.4"], ["Shares"], ["Basic", "100"], ["Diluted", "110"]]
    facts = facts_of(spark, {1: (2021, rows)}).facts.collect()
    got = {(r["account"], r["occurrence"]): r["amount"] for r in facts}
    assert got == {("Basic", 1): 1.5, ("Diluted", 1): 1.4, ("Basic", 2): 100.0, ("Diluted", 2): 110.0}


def test_header_rows_and_repeated_or_empty_cells_do_not_count_as_occurrences(spark):
    rows = [["Revenue", "12 Months Ended"], [None, "Dec. 31, 2021"], ["Revenue", "5"], ["Cost", "1"], ["Revenue", "7"]]
    sheets, cells, lines = build(spark, {1: (2021, rows)})
    odd = cells.where("row_idx = 4 AND text = 'Revenue'").selectExpr(
        "path", "cik", "sheet_idx", "CAST(NULL AS int) row_idx", "col_idx", "text")
    empty = cells.where("row_idx = 3 AND col_idx = 1").selectExpr(
        "path", "cik", "sheet_idx", "5 row_idx", "col_idx - 1 col_idx", "CAST(NULL AS string) text")
    facts = st.extract_facts(sheets, cells.union(cells).union(odd).union(empty), lines).facts.collect()
    got = sorted((r["row_idx"], r["account"], r["occurrence"], r["amount"]) for r in facts)
    assert got == [(2, "Revenue", 1, 5.0)] * 2 + [(3, "Cost", 1, 1.0)] * 2 + [(4, "Revenue", 2, 7.0)] * 2


def test_amount_text_that_is_not_a_number_becomes_null(spark):
    rows = [["Income", "12 Months Ended"], [None, "Dec. 31, 2021", "Dec. 31, 2020", "Dec. 31, 2019"],
            ["A", "(123)", " 45 ", "—"], ["B", "N/A", "1,000", "-7.5"]]
    facts = facts_of(spark, {1: (2021, rows)}).facts.collect()
    got = {(r["account"], r["fiscal_year"]): r["amount"] for r in facts}
    assert got == {("A", 2021): None, ("A", 2020): 45.0, ("A", 2019): None,
                   ("B", 2021): None, ("B", 2020): None, ("B", 2019): -7.5}


def test_row_inserted_later_survives_the_label_merge_but_not_the_position_merge(spark):
    early = [["Income", "12 Months Ended"], [None, "Dec. 31, 2020", "Dec. 31, 2019"],
             ["Revenue", "100", "90"], ["Cost", "50", "45"]]
    later = [["Income", "12 Months Ended"], [None, "Dec. 31, 2021", "Dec. 31, 2020"],
             ["Revenue", "120", "101"], ["Research", "7", "6"], ["Cost", "60", "51"]]
    facts = facts_of(spark, {1: (2020, early), 2: (2021, later)}).facts
    merged = {(r["account"], r["fiscal_year"]): r["amount"] for r in mg.merge_statements(facts).collect()}
    assert merged[("Research", 2021)] == 7 and ("Research", 2020) not in merged
    assert merged[("Cost", 2021)] == 60 and merged[("Revenue", 2020)] == 100
    filled = {(r["account"], r["fiscal_year"]): (r["amount"], r["is_filled"])
              for r in st.formatted_statement(facts).collect()}
    assert filled[("Research", 2019)] == (0.0, True) and filled[("Research", 2020)] == (0.0, True)
    by_position = {(r["account"], r["fiscal_year"]): r["amount"] for r in mg.merge_first(facts).collect()}
    assert ("Research", 2021) not in by_position
    # Position alignment reads row 3 of the later report, which is Research.
    assert by_position[("Cost", 2021)] == 7


def test_revenue_renamed_is_chosen_per_year(spark):
    old = [["Income", "12 Months Ended"], [None, "Dec. 31, 2020", "Dec. 31, 2019"], ["Net sales", "100", "80"]]
    new = [["Income", "12 Months Ended"], [None, "Dec. 31, 2021", "Dec. 31, 2020"], ["Revenue", "150", "100"]]
    stmt = st.formatted_statement(facts_of(spark, {1: (2020, old), 2: (2021, new)}).facts)
    rev = {r["fiscal_year"]: (r["account"], r["revenue"]) for r in gr.revenue_series(stmt).collect()}
    assert rev == {2019: ("Net sales", 80.0), 2020: ("Net sales", 100.0), 2021: ("Revenue", 150.0)}
    growth = {r["fiscal_year"]: r["growth"] for r in gr.growth_series(gr.revenue_series(stmt)).collect()}
    assert growth[2019] is None and growth[2020] == pytest.approx(0.25) and growth[2021] == pytest.approx(0.5)


def test_growth_carries_the_last_revenue_across_a_gap_and_zero_gives_null(spark):
    rev = spark.createDataFrame([(1, 2018, 0.0), (1, 2019, 10.0), (1, 2020, None), (1, 2021, 15.0)],
                                "cik bigint, fiscal_year int, revenue double")
    got = {r["fiscal_year"]: r["growth"] for r in gr.growth_series(rev).collect()}
    assert got[2018] is None and got[2019] is None
    assert got[2020] == 0.0 and got[2021] == pytest.approx(0.5)
    latest = gr.latest_growth(gr.growth_series(rev)).collect()[0]
    assert latest["last_year"] == 2021 and latest["growth"] == pytest.approx(0.5)


def test_companies_never_mix(spark):
    a = build(spark, {1: (2021, [["I", "12 Months Ended"], [None, "Dec. 31, 2021"], ["Revenue", "1"]])}, cik=1)
    b = build(spark, {1: (2021, [["I", "12 Months Ended"], [None, "Dec. 31, 2020"], ["Cost", "2"]])}, cik=2)
    tables = [x.unionByName(y) for x, y in zip(a, b)]
    out = st.formatted_statement(st.extract_facts(*tables).facts).collect()
    assert sorted((r["cik"], r["account"], r["fiscal_year"]) for r in out) == [(1, "Revenue", 2021), (2, "Cost", 2020)]
