"""Queries without reference SQL, checked against brute-force versions built
from the raw tables and from other, SQL-checked query results."""

import math
import os

import pytest

from ledgerspark import jobs
from ledgerspark.operators import sheets as sh
from ledgerspark.plans import statements as st
from ledgerspark.tables import Tables

from conftest import data_root


def _missing(v) -> bool:
    return v is None or (isinstance(v, float) and math.isnan(v))


def folders():
    out = ["sf0.001"]
    if os.path.isdir(f"{os.environ.get('TEST_DATA_DIR', '')}/odd"):
        out.append("odd")
    return out


@pytest.mark.parametrize("folder", folders())
def test_pivot_matches_a_pandas_pivot(spark, folder):
    root = f"{data_root()}/{folder}"
    pivot = jobs.pivot_statement(spark, root).toPandas()
    long = jobs.formatted_statement(spark, root).toPandas()
    years = sorted(long["fiscal_year"].unique())
    assert [c for c in pivot.columns if c.isdigit()] == [str(y) for y in years]
    expected = long.pivot_table(index=["cik", "line_no", "account", "occurrence"],
                                columns="fiscal_year", values="amount", aggfunc="first")
    assert len(pivot) == len(expected)
    got = pivot.set_index(["cik", "line_no", "account", "occurrence"])
    for (key, row) in expected.iterrows():
        for y in years:
            a, b = row[y], got.loc[key, str(y)]
            if _missing(a) or _missing(b):
                assert _missing(a) and _missing(b)
            else:
                assert a == b


@pytest.mark.parametrize("folder", folders())
def test_rejects_agree_with_the_raw_tables_and_other_queries(spark, folder):
    root = f"{data_root()}/{folder}"
    t = Tables(spark, root)
    rejects = jobs.ingest_rejects(spark, root).toPandas()
    by_stage = {s: g for s, g in rejects.groupby("stage")}

    ws = t.workbook_sheets.toPandas()
    broken = set(ws.loc[ws["status"] != "ok", "path"])
    assert set(by_stage.get("open", rejects.iloc[:0])["path"]) == broken

    readable = set(ws.loc[ws["status"] == "ok", "path"])
    chosen = {(r["path"], r["statement"]) for r in jobs.classify_sheets(spark, root).collect()}
    missing = {(p, s) for p in readable for s in sh.STATEMENTS} - chosen
    got = by_stage.get("classify", rejects.iloc[:0])
    assert set(zip(got["path"], got["statement"])) == missing

    facts = jobs.cast_amounts(spark, root).where("amount IS NULL").toPandas()
    cast = by_stage.get("cast", rejects.iloc[:0])
    assert len(cast) == len(facts)

    annotated = st.extract_from_tables(t).annotated.toPandas()
    yearless = annotated[(annotated["col_idx"] >= 1) & annotated["fiscal_year"].isna()]
    label = by_stage.get("label", rejects.iloc[:0])
    got_cols = label[label["col_idx"].notna()]
    assert set(zip(got_cols["path"], got_cols["statement"], got_cols["col_idx"].astype(int))) == \
        set(zip(yearless["path"], yearless["statement"], yearless["col_idx"].astype(int)))
    repeated = annotated[annotated["repeated_year"]]
    got_sheets = label[label["col_idx"].isna()]
    assert set(zip(got_sheets["path"], got_sheets["statement"])) == \
        set(zip(repeated["path"], repeated["statement"]))
