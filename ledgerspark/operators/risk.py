"""Market return, beta and CAPM expected returns per stock."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.operators.prices import is_index

PERIODS_PER_YEAR = {"day": 252, "week": 52, "month": 12}


def market_return(returns: DataFrame) -> DataFrame:
    """Mean log return of each market index on its own calendar, not
    annualised, and the number of returns: ``symbol, market_return,
    n_returns``."""
    return benchmark_return(returns.where(is_index(F.col("symbol"))))


def benchmark_return(returns: DataFrame) -> DataFrame:
    """As :func:`market_return`, for every symbol: any of them can be a benchmark."""
    return returns.groupBy("symbol").agg(F.avg("log_return").alias("market_return"),
                                         F.count("log_return").alias("n_returns"))


def return_moments(aligned: DataFrame) -> DataFrame:
    """Per ticker: the sample covariance of stock and market returns over
    complete pairs, and the sample variance of every market return, rows
    with a missing stock return included. ``ticker, benchmark, covariance,
    market_variance``. One partially aggregated group-by."""
    return aligned.groupBy("ticker").agg(
        F.first("benchmark", ignorenulls=True).alias("benchmark"),
        F.covar_samp("r_stock", "r_market").alias("covariance"),
        F.var_samp("r_market").alias("market_variance"))


def return_covariance(aligned: DataFrame) -> DataFrame:
    return return_moments(aligned).select("ticker", "covariance")


def market_variance(aligned: DataFrame) -> DataFrame:
    return return_moments(aligned).select("ticker", "market_variance")


def beta(aligned: DataFrame) -> DataFrame:
    """``covariance / market_variance`` per ticker, NULL when either is NULL
    or the variance is 0. Unlike a regression slope, the variance keeps
    market returns whose stock return is missing."""
    m = return_moments(aligned)
    return m.select("ticker", "benchmark", "covariance", "market_variance",
                    F.try_divide("covariance", F.when(F.col("market_variance") != 0,
                                                     F.col("market_variance"))).alias("beta"))


def capm(betas: DataFrame, market: DataFrame, risk_free: DataFrame,
         interval: str = "month") -> DataFrame:
    """Expected return per stock in the historical and textbook forms:
    ``ticker, benchmark, beta, market_return, risk_free_as_written,
    capm_as_written, risk_free_textbook, capm_textbook``.

    With ``m`` the benchmark's mean log return per period and ``n`` periods a
    year, ``p = m - risk_free_as_written`` and ``capm_as_written = p + beta *
    p``; ``capm_textbook = rf + beta * (exp(n * m) - 1 - rf)`` with ``rf =
    risk_free_textbook``. ``risk_free`` is the one-row rate table, joined on
    a constant key and broadcast; the market table has one row per index.
    """
    n = PERIODS_PER_YEAR[interval]
    rates = F.broadcast(risk_free.select(F.lit(1).alias("one"), "risk_free_as_written",
                                         "risk_free_textbook"))
    mkt = market.select(F.col("symbol").alias("benchmark"), "market_return")
    x = betas.join(mkt, "benchmark", "left").withColumn("one", F.lit(1)).join(rates, "one", "left")
    m, b = F.col("market_return"), F.col("beta")
    rfw, rft = F.col("risk_free_as_written"), F.col("risk_free_textbook")
    p = m - rfw
    return x.select("ticker", "benchmark", "beta", "market_return", "risk_free_as_written",
                    (p + b * p).alias("capm_as_written"), "risk_free_textbook",
                    (rft + b * (F.exp(F.lit(float(n)) * m) - F.lit(1.0) - rft)).alias("capm_textbook"))
