"""Merged statements and their grids, worked by hand."""

from ledgerspark.operators import merge as mg

FACTS = "cik bigint, form string, statement string, report_year int, accession string, row_idx int, " \
        "account string, occurrence int, fiscal_year int, amount double"


def _facts(spark):
    rows = [
        # The first report supplies 2019 and 2020, the second only 2021.
        (2020, "A", 2, "Revenue", 2020, 10.0), (2020, "A", 2, "Revenue", 2019, 9.0), (2020, "A", 3, "Tax", 2020, 1.0),
        (2021, "B", 2, "Revenue", 2021, 12.0), (2021, "B", 2, "Revenue", 2020, 11.0), (2021, "B", 4, "Fees", 2020, 5.0),
        # An amended copy of the first year supplies nothing, but has a line of its own.
        (2021, "C", 5, "Other", 2020, 7.0),
    ]
    return spark.createDataFrame([(1, "10-K", "income", y, a, r, n, 1, fy, v) for y, a, r, n, fy, v in rows], FACTS)


def test_each_year_comes_whole_from_one_report(spark):
    got = {(r.line_no, r.account, r.fiscal_year): r.amount for r in mg.merge_statements(_facts(spark)).collect()}
    assert got == {(1, "Revenue", 2019): 9.0, (1, "Revenue", 2020): 10.0, (1, "Revenue", 2021): 12.0,
                   (2, "Tax", 2019): None, (2, "Tax", 2020): 1.0, (3, "Fees", 2021): None}


def test_the_grid_holds_every_label_and_year(spark):
    got = {(r.account, r.fiscal_year): (r.amount, r.is_filled) for r in mg.fill_missing(_facts(spark)).collect()}
    reported = {("Revenue", 2019): 9.0, ("Revenue", 2020): 10.0, ("Revenue", 2021): 12.0, ("Tax", 2020): 1.0}
    assert got == {(a, y): (reported.get((a, y), 0.0), (a, y) not in reported)
                   for a in ("Revenue", "Tax", "Fees", "Other") for y in (2019, 2020, 2021)}
