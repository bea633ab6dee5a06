"""Portfolios, market medians, trailing income and adjusted closes against worked cases and plainer versions.

All companies, prices and amounts are made up for the test.
"""

import datetime as dt
import random
import statistics

import numpy as np
import pytest

from ledgerspark.operators.dividends import adjusted_closes
from ledgerspark.plans.portfolio import best_weights
from ledgerspark.plans.quarterly import trailing_income


def _best_by_search(beta, excess, own, variance):
    """Long-only weights that maximise the Sharpe ratio, one coordinate at a time until nothing moves."""
    covariance = variance * np.outer(beta, beta) + np.diag(own)
    share = np.zeros(len(beta))
    for _ in range(20000):
        before = share.copy()
        for i in range(len(beta)):
            others = covariance[i] @ share - covariance[i, i] * share[i]
            share[i] = max(0.0, (excess[i] - others) / covariance[i, i])
        if np.abs(share - before).max() <= 1e-14 * max(share.max(), 1e-300):
            break
    return share / share.sum()


@pytest.mark.parametrize("seed", range(3))
def test_weights_are_the_best_long_only_mix(spark, seed):
    rng = np.random.default_rng(seed)
    n, variance, rate = 40, 0.002, 0.003
    beta, mean, own = rng.normal(0.8, 0.9, n), rng.normal(0.005, 0.01, n), rng.uniform(0.0005, 0.02, n)
    beta[0], beta[2], mean[2] = 0.0, beta[1], mean[1]   # a stock apart from the market, and two that turn together
    rows = [("^A", f"S{i:02}", float(beta[i]), float(mean[i]), float(own[i])) for i in range(n)]
    rows += [("^POOR", "P", 1.0, 0.001, 0.01), ("^NORATE", "Q", 1.0, 0.1, 0.01), ("^CALM", "R", 0.0, 0.1, 0.01)]
    stocks = spark.createDataFrame(rows, "benchmark string, ticker string, beta double, mean_return double, own_variance double")
    markets = spark.createDataFrame([("^A", variance, rate), ("^POOR", variance, rate), ("^NORATE", variance, None), ("^CALM", variance, rate)],
                                    "benchmark string, variance double, risk_free double")
    found = {r.ticker: r.weight for r in best_weights(stocks, markets).collect()}
    expected = _best_by_search(beta, mean - rate, own, variance)
    assert found.pop("R") == 1.0
    assert sorted(found) == [f"S{i:02}" for i in range(n)]
    assert [found[f"S{i:02}"] for i in range(n)] == pytest.approx(list(expected), abs=1e-9)


def test_trailing_income_replaces_last_years_quarters(spark):
    schema = "cik long, account string, occurrence int, period_end date, filed date, accession string, value double"

    def period(end, value, filed=dt.date(2022, 1, 1), accession="a", account="Revenue"):
        return (1, account, 1, end, filed, accession, value)

    quarters = [period(dt.date(2020, 3, 31), 10.0), period(dt.date(2020, 6, 30), 20.0), period(dt.date(2020, 9, 30), None),
                period(dt.date(2021, 4, 3), 11.0), period(dt.date(2021, 6, 30), 25.0), period(dt.date(2021, 9, 30), 30.0),
                # Filed later for the same month: it doesn't count, nor does its other account.
                period(dt.date(2021, 3, 31), 99.0, dt.date(2022, 1, 2)), period(dt.date(2021, 3, 31), 1.0, dt.date(2022, 1, 2), account="Tax")]
    years = [period(dt.date(2020, 12, 31), 100.0), period(dt.date(2021, 12, 31), 120.0), period(dt.date(2021, 12, 31), None, account="Tax")]
    found = {(r.account, r.month): r.value for r in trailing_income(
        spark.createDataFrame(quarters, schema), spark.createDataFrame(years, schema)).collect()}
    assert found == {("Revenue", dt.date(2020, 12, 1)): 100.0, ("Revenue", dt.date(2021, 3, 1)): 101.0,
                     ("Revenue", dt.date(2021, 6, 1)): 106.0, ("Revenue", dt.date(2021, 12, 1)): 120.0}


def test_dividends_lower_earlier_closes_only(spark):
    loaded, later = dt.datetime(2021, 1, 1), dt.datetime(2021, 2, 1)
    closes = {1: 10.0, 2: 0.0, 4: 20.0, 5: 21.0}
    bars = spark.createDataFrame([("A", dt.date(2020, 1, d), c, None, loaded) for d, c in closes.items()],
                                 "symbol string, price_date date, close double, adj_close double, loaded_at timestamp")
    events = [("A", 1, "dividend", 5.0, loaded), ("A", 3, "dividend", 4.0, loaded), ("A", 4, "split", 2.0, loaded),
              ("A", 5, "dividend", 9.0, loaded), ("A", 5, "dividend", None, later), ("A", 6, "split", 10.0, loaded), ("B", 1, "split", 2.0, loaded)]
    frame = spark.createDataFrame([(s, dt.date(2020, 1, d), *rest) for s, d, *rest in events],
                                  "symbol string, ex_date date, kind string, amount double, loaded_at timestamp")
    found = {r.price_date.day: r.adjusted_close for r in adjusted_closes(bars, frame).collect()}
    # The dividend of 4 is 2 in today's shares, a fifth of the close before it.
    assert found == pytest.approx({1: 8.0, 2: 0.0, 4: 20.0, 5: 21.0})
