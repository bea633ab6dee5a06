"""What CAPM expected of each stock at the end of every month, and what came."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerspark.functions.numeric import safe_log_ratio
from ledgerspark.operators import macro as mc
from ledgerspark.operators import prices as px
from ledgerspark.session import materialize

AHEAD = 12   # months from an expectation to its outcome


def _months_seen_from(lookback: int) -> Column:
    """The months whose lookback window reaches ``period_start``."""
    return F.explode(F.sequence("period_start", F.add_months("period_start", lookback), F.expr("interval 1 month")))


def _in_window(previous_date: str, lookback: int) -> Column:
    """Whether a return's earlier close lies in the window that ends with ``month``."""
    return F.col(previous_date) >= F.add_months(F.last_day("month"), -lookback)


def past_betas(calendar: DataFrame, lookback: int) -> DataFrame:
    """Beta of every stock at the end of each month of its ``calendar``, with both sides'
    closes then and a year later.

    A month's return counts for the windows of the following ``lookback`` months.
    It is copied to them where the stock already lies, and summed there at once.
    """
    by_month = Window.partitionBy("ticker").orderBy("period_start")
    number = F.year("period_start") * 12 + F.month("period_start")
    later = Window.partitionBy("ticker").orderBy(number).rangeBetween(AHEAD, AHEAD)
    rows = calendar.select(
        "*", F.lag("stock_date").over(by_month).alias("stock_before"), F.lag("market_date").over(by_month).alias("market_before"),
        safe_log_ratio(F.col("stock_close"), F.lag("stock_close").over(by_month)).alias("r_stock"),
        safe_log_ratio(F.col("market_close"), F.lag("market_close").over(by_month)).alias("r_market"),
        F.max("stock_close").over(later).alias("stock_later"), F.max("market_close").over(later).alias("market_later"))
    seen = rows.withColumn("month", _months_seen_from(lookback)) \
        .withColumn("r_stock", F.when(_in_window("stock_before", lookback), F.col("r_stock"))) \
        .withColumn("r_market", F.when(_in_window("market_before", lookback), F.col("r_market")))
    now = F.col("month") == F.col("period_start")
    closes = ["stock_close", "market_close", "stock_later", "market_later"]
    return seen.groupBy("ticker", "benchmark", "month").agg(
        F.covar_samp("r_stock", "r_market").alias("covariance"), F.var_samp("r_market").alias("variance"),
        F.count(F.when(F.col("r_stock").isNotNull(), F.col("r_market"))).alias("n_returns"),
        *[F.max(F.when(now, F.col(c))).alias(c) for c in closes])


def past_market_returns(closes: DataFrame, lookback: int) -> DataFrame:
    """Mean monthly log return of each index over the window that ends with each month."""
    by_month = Window.partitionBy("symbol").orderBy("period_start")
    rows = closes.where(px.is_index(F.col("symbol"))).select(
        "symbol", "period_start", F.lag("price_date").over(by_month).alias("date_before"),
        safe_log_ratio(F.col("adj_close"), F.lag("adj_close").over(by_month)).alias("log_return"))
    return rows.withColumn("month", _months_seen_from(lookback)).where(_in_window("date_before", lookback)) \
        .groupBy(F.col("symbol").alias("benchmark"), "month").agg(F.avg("log_return").alias("market_return"))


def capm_backtest(price_bars: DataFrame, benchmarks: DataFrame, macro_obs: DataFrame, years: int = 5) -> DataFrame:
    """The return CAPM expected of each stock at every month's end, beside that of the next
    twelve months: ``ticker, month, benchmark, beta, n_returns, expected_return,
    actual_return, actual_market_return, error``.

    Each expectation is the one :func:`ledgerspark.plans.risk.capm` gives on the month's
    last day, so it knows nothing later. Months without a positive close of the stock
    then and a year later have no row.
    """
    closes = materialize(px.resample_prices(px.read_prices(price_bars)))
    rows = past_betas(px.common_calendar(closes, benchmarks, with_dates=True), 12 * years) \
        .where((F.col("stock_close") > 0) & (F.col("stock_later") > 0))
    months = closes.select(F.col("period_start").alias("month"))
    rates = mc.monthly_bill_rates(mc.read_macro_series(macro_obs), months)
    rate, market = F.col("risk_free_textbook"), F.col("market_return")
    has_market = (F.col("market_close") > 0) & (F.col("market_later") > 0)
    return rows.join(past_market_returns(closes, 12 * years), ["benchmark", "month"], "left").join(rates, "month", "left") \
        .withColumn("beta", F.try_divide("covariance", F.when(F.col("variance") != 0, F.col("variance")))) \
        .withColumn("expected_return", rate + F.col("beta") * (F.exp(12 * market) - 1 - rate)) \
        .withColumn("actual_return", F.col("stock_later") / F.col("stock_close") - 1) \
        .select("ticker", "month", "benchmark", "beta", "n_returns", "expected_return", "actual_return",
                F.when(has_market, F.try_divide("market_later", "market_close") - 1).alias("actual_market_return"),
                (F.col("expected_return") - F.col("actual_return")).alias("error"))
