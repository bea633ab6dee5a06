"""A worked beta and CAPM case with hand-computed expectations.

Prices are built as 100 * exp(cumulative log return); series values, tickers
and indexes are made up for the test.
"""

import datetime as dt
import math

import pytest

from ledgerspark.operators import macro as mc
from ledgerspark.plans import risk as rp

AS_OF = dt.date(2021, 12, 31)
LOADED = dt.datetime(2022, 1, 3)


def _bars(symbol, start_month, returns):
    price, rows = 100.0, [(symbol, dt.date(2021, start_month, 1), 100.0)]
    for k, r in enumerate(returns, start=1):
        price *= math.exp(r)
        rows.append((symbol, dt.date(2021, start_month + k, 1), price))
    return rows


@pytest.fixture(scope="module")
def inputs(spark):
    bars = _bars("^IDX0", 8, [0.10, 0.01, 0.02, -0.01]) + _bars("ACME", 9, [0.02, 0.04, -0.02])
    price_bars = spark.createDataFrame(
        [(s, d, p, p, 0, LOADED) for s, d, p in bars],
        "symbol string, price_date date, close double, adj_close double, volume bigint, loaded_at timestamp")
    registry = spark.createDataFrame(
        [(0, "0", 1001, "ACME", "ACME CORP", "^IDX0")],
        "entry_pos bigint, reg_key string, cik_str bigint, ticker string, title string, exchange string")
    macro = spark.createDataFrame(
        [("CPIAUCSL", dt.date(1983, 8, 1), "100", dt.date(1983, 9, 1)),
         ("CPIAUCSL", dt.date(2020, 12, 1), "240", dt.date(2021, 1, 1)),
         ("CPIAUCSL", dt.date(2021, 12, 1), "250", dt.date(2022, 1, 1)),
         ("TB3MS", dt.date(2021, 12, 1), "2.0", dt.date(2022, 1, 1))],
        "series_id string, obs_date date, value string, realtime_start date")
    return price_bars, registry, macro


def test_market_return_is_the_mean_log_return(inputs):
    row = rp.market_returns(inputs[0], AS_OF).collect()[0]
    assert row["market_return"] == pytest.approx(0.03)


def test_beta_uses_all_market_returns_for_the_variance(inputs):
    from ledgerspark.operators import risk as rk
    row = rk.beta(rp.aligned(inputs[0], inputs[1], AS_OF)).collect()[0]
    assert row["covariance"] == pytest.approx(0.000466667, abs=1e-9)
    assert row["market_variance"] == pytest.approx(0.002333333, abs=1e-9)
    assert row["beta"] == pytest.approx(0.2)


def test_capm_in_both_forms(inputs):
    row = rp.capm(*inputs, as_of=AS_OF).collect()[0]
    assert row["risk_free_as_written"] == pytest.approx(4.5)
    assert row["capm_as_written"] == pytest.approx(-5.364)
    assert row["risk_free_textbook"] == pytest.approx(0.02)
    assert row["capm_textbook"] == pytest.approx(0.102666, abs=1e-6)


def test_inflation_needs_the_exact_base_month(inputs):
    series = mc.read_macro_series(inputs[2])
    assert mc.inflation_rate(series, as_of=AS_OF).collect()[0]["inflation"] == pytest.approx(1.5)
    missing = mc.inflation_rate(series, base_date=dt.date(1983, 9, 1), as_of=AS_OF)
    assert missing.collect()[0]["inflation"] is None


def test_beta_of_an_index_against_itself_is_one(spark, inputs):
    registry = spark.createDataFrame(
        [(0, "0", 1, "IDXCOPY", "COPY", "^IDX0")],
        "entry_pos bigint, reg_key string, cik_str bigint, ticker string, title string, exchange string")
    copy = inputs[0].where("symbol = '^IDX0'").selectExpr(
        "'IDXCOPY' AS symbol", "price_date", "close", "adj_close * 3 AS adj_close", "volume", "loaded_at")
    from ledgerspark.operators import risk as rk
    row = rk.beta(rp.aligned(inputs[0].unionByName(copy), registry, AS_OF)).collect()[0]
    assert row["beta"] == pytest.approx(1.0)
