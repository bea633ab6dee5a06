"""Randomized checks against brute-force Python versions, and invariances
(row order and partitioning, other companies, price scale)."""

import math

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as stx

from ledgerspark.operators import forecast as fc
from ledgerspark.operators import growth as gr
from ledgerspark.operators import prices as px
from ledgerspark.operators import risk as rk

SETTINGS = settings(max_examples=8, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture, HealthCheck.too_slow])
HIST = "cik bigint, account string, occurrence int, fiscal_year int, amount double"

amounts = stx.one_of(stx.none(), stx.integers(-500, 5000).map(float))
company = stx.lists(stx.tuples(stx.integers(2000, 2015), amounts), min_size=1, max_size=6,
                    unique_by=lambda t: t[0])


def brute_growth(series):
    """Growth per year: carry the last known revenue forward, compare with
    the previous row."""
    out, last, prev = {}, None, None
    for year, rev in sorted(series):
        cur = rev if rev is not None else last
        out[year] = None if cur is None or prev in (None, 0) else cur / prev - 1
        last, prev = cur, cur
    return out


def brute_forecast(seed, growth, periods):
    if growth is None:
        return [None] * periods
    out, v = [], seed
    for _ in range(periods):
        if v is None:
            out.append(None)
            continue
        x = v * (1 + growth)
        v = x if (math.isnan(x) or abs(x) >= 2 ** 52) else float(math.ceil(x))
        out.append(v)
    return out


@SETTINGS
@given(stx.lists(company, min_size=1, max_size=5), stx.integers(0, 4))
def test_growth_and_forecast_match_brute_force(spark, companies, periods):
    rows = [(cik, "Revenue", 1, y, a) for cik, series in enumerate(companies) for y, a in series]
    hist = spark.createDataFrame(rows, HIST).repartition(3)
    growth = gr.growth_series(gr.revenue_series(hist, use_filled=False))
    got = {(r["cik"], r["fiscal_year"]): r["growth"] for r in growth.collect()}
    latest = {}
    for cik, series in enumerate(companies):
        expected = brute_growth(series)
        for y, g in expected.items():
            assert got[(cik, y)] == pytest.approx(g) if g is not None else got[(cik, y)] is None
        latest[cik] = expected[max(expected)]
    lg = gr.latest_growth(growth)
    projected = fc.forecast_accounts(hist, lg, periods).collect()
    by_cik = {}
    for r in projected:
        by_cik.setdefault(r["cik"], []).append((r["fiscal_year"], r["amount"]))
    for cik, series in enumerate(companies):
        last_year, seed = max(series)
        want = brute_forecast(seed, latest[cik], periods)
        have = [a for _, a in sorted(by_cik.get(cik, []))]
        assert [y for y, _ in sorted(by_cik.get(cik, []))] == list(range(last_year + 1, last_year + 1 + periods))
        assert have == pytest.approx(want) if None not in want else have == want


def _aligned(spark, stock, market):
    rows = [("S", "^M", i, s, m) for i, (s, m) in enumerate(zip(stock, market))]
    df = spark.createDataFrame(rows, "ticker string, benchmark string, i int, s double, m double")
    from pyspark.sql import Window
    from pyspark.sql import functions as F
    w = Window.partitionBy("ticker").orderBy("i")
    return df.select("ticker", "benchmark",
                     px.safe_log_ratio(F.col("s"), F.lag("s").over(w)).alias("r_stock"),
                     px.safe_log_ratio(F.col("m"), F.lag("m").over(w)).alias("r_market"))


prices = stx.lists(stx.one_of(stx.none(), stx.floats(1, 1000)), min_size=3, max_size=20)


@SETTINGS
@given(prices, stx.data())
def test_beta_matches_brute_force_and_ignores_price_scale(spark, stock, data):
    market = data.draw(stx.lists(stx.floats(1, 1000), min_size=len(stock), max_size=len(stock)))
    row = rk.beta(_aligned(spark, stock, market)).collect()[0]

    def rets(p):
        return [None if a is None or b is None else math.log(b / a) for a, b in zip(p, p[1:])]
    rs, rm = rets(stock), rets(market)
    pairs = [(a, b) for a, b in zip(rs, rm) if a is not None and b is not None]
    cov = None
    if len(pairs) >= 2:
        ma, mb = sum(a for a, _ in pairs) / len(pairs), sum(b for _, b in pairs) / len(pairs)
        cov = sum((a - ma) * (b - mb) for a, b in pairs) / (len(pairs) - 1)
    mm = sum(rm) / len(rm)
    var = sum((b - mm) ** 2 for b in rm) / (len(rm) - 1) if len(rm) >= 2 else None
    want = None if cov is None or not var else cov / var
    if want is None:
        assert row["beta"] is None or var is not None and abs(var) < 1e-12
    else:
        assert row["beta"] == pytest.approx(want, rel=1e-6, abs=1e-9)
        scaled = rk.beta(_aligned(spark, [None if p is None else p * 7 for p in stock], market)).collect()[0]
        assert scaled["beta"] == pytest.approx(row["beta"], rel=1e-6, abs=1e-9)


def test_statement_results_ignore_partitioning_and_other_companies(spark, sf_small):
    from ledgerspark.plans import statements as st
    from ledgerspark.tables import Tables
    facts = st.income_from_tables(Tables(spark, sf_small))
    base = sorted(tuple(r) for r in st.forecast_statement(facts).collect())
    shuffled = sorted(tuple(r) for r in st.forecast_statement(facts.repartition(7, "amount")).collect())
    assert base == shuffled
    one = facts.select("cik").distinct().orderBy("cik").first()["cik"]
    alone = sorted(tuple(r) for r in st.forecast_statement(facts.where(f"cik = {one}")).collect())
    assert alone == [r for r in base if r[0] == one]
