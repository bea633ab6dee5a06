"""Price bars: clean closes, lookback windows, resampling, returns and the
stock/benchmark calendar."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerspark.functions.numeric import safe_log_ratio
from ledgerspark.operators.companies import INDEX_PREFIX

DEFAULT_AS_OF = dt.date(2026, 10, 1)
SPREAD = 32   # tasks that share the stocks of one benchmark
INTERVALS = {"day": "day", "week": "week", "month": "month"}


def delivery_order() -> F.Column:
    """Which delivery of a price wins: the latest ``loaded_at``, then the
    larger ``adj_close`` with NULL last."""
    return F.struct("loaded_at", F.col("adj_close").isNotNull(), "adj_close")


def current_bars(price_bars: DataFrame) -> DataFrame:
    """Per ``(symbol, price_date)`` the winning delivery:
    ``symbol, price_date, close, adj_close, loaded_at``."""
    best = price_bars.groupBy("symbol", "price_date").agg(
        F.max_by(F.struct("close", "adj_close", "loaded_at"), delivery_order()).alias("b"))
    return best.select("symbol", "price_date", "b.close", "b.adj_close", "b.loaded_at")


def read_prices(price_bars: DataFrame, symbols: DataFrame | None = None) -> DataFrame:
    """One adjusted close per symbol and day, the latest delivery winning:
    ``symbol, price_date, adj_close`` (zero and NULL closes kept).

    ``symbols`` (a ``symbol`` column) restricts the result to those symbols;
    the semi join runs before the aggregation, and adaptive execution
    broadcasts the symbol list when it is small."""
    if symbols is not None:
        price_bars = price_bars.join(symbols.select("symbol").distinct(), "symbol", "left_semi")
    return current_bars(price_bars).select("symbol", "price_date", "adj_close")


def lookback_window(prices: DataFrame, as_of: dt.date = DEFAULT_AS_OF, years: int = 5) -> DataFrame:
    """Rows with ``price_date`` from ``as_of`` minus ``12 * years`` months to
    ``as_of``, both ends included. The predicate is on a grouping column of
    :func:`read_prices`, so it reaches the Parquet scan."""
    start = F.add_months(F.lit(as_of), -12 * years)
    return prices.where(F.col("price_date").between(start, F.lit(as_of)))


def resample_prices(prices: DataFrame, interval: str = "month") -> DataFrame:
    """One close per symbol and interval: the latest day with a non-NULL
    ``adj_close``. Weeks start on Monday. ``symbol, period_start, price_date,
    adj_close``."""
    if interval not in INTERVALS:
        raise ValueError(f"interval must be one of {sorted(INTERVALS)}")
    start = F.to_date(F.date_trunc(INTERVALS[interval], F.col("price_date")))
    usable = prices.where(F.col("adj_close").isNotNull()).withColumn("period_start", start)
    best = usable.groupBy("symbol", "period_start").agg(
        F.max_by(F.struct("price_date", "adj_close"), "price_date").alias("b"))
    return best.select("symbol", "period_start", "b.price_date", "b.adj_close")


def log_returns(resampled: DataFrame) -> DataFrame:
    """``ln(close / previous close)`` per symbol between consecutive existing
    intervals; NULL on the first row and for non-positive prices:
    ``symbol, period_start, log_return``. Each window partition holds one
    symbol's resampled closes, at most one row per interval."""
    w = Window.partitionBy("symbol").orderBy("period_start")
    prev = F.lag("adj_close").over(w)
    return resampled.select("symbol", "period_start",
                            safe_log_ratio(F.col("adj_close"), prev).alias("log_return"))


def is_index(symbol: F.Column) -> F.Column:
    return symbol.startswith(INDEX_PREFIX)


def benchmark_closes(resampled: DataFrame, stocks: DataFrame, with_dates: bool = False) -> DataFrame:
    """The closes of every benchmark on every stock that is measured against it:
    ``ticker, benchmark, period_start, market_close``, and ``market_date`` if asked for.

    A benchmark's closes are one row with an array, at most one entry per interval.
    Each such row is copied to ``SPREAD`` tasks and each stock goes to one of them,
    so a benchmark that all stocks share is not left to one task.
    """
    wanted = stocks.select(F.col("benchmark").alias("symbol")).distinct()
    dates = [F.col("price_date").alias("market_date")] if with_dates else []
    closes = resampled.join(wanted, "symbol", "left_semi").groupBy(F.col("symbol").alias("benchmark")).agg(
        F.collect_list(F.struct("period_start", F.col("adj_close").alias("market_close"), *dates)).alias("closes"))
    copies = closes.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))))
    return stocks.withColumn("part", F.pmod(F.xxhash64("ticker"), F.lit(SPREAD)).cast("int")) \
        .join(copies, ["benchmark", "part"]).select("ticker", "benchmark", F.inline("closes"))


def common_calendar(resampled: DataFrame, benchmarks: DataFrame, with_dates: bool = False,
                    tasks: int | None = None) -> DataFrame:
    """Each stock's closes and those of its benchmark, one row per interval that either has:
    ``ticker, benchmark, period_start, stock_close, market_close``, laid out by ticker.
    ``with_dates`` adds the days of both closes, ``stock_date`` and ``market_date``.

    ``benchmarks`` holds ``request, benchmark`` (see
    :func:`~ledgerspark.operators.companies.resolve_benchmark`); a benchmark
    may have any symbol. ``tasks`` says how many share the stocks, if not left to Spark.
    """
    stocks = benchmarks.where(F.col("benchmark").isNotNull()) \
        .select(F.col("request").alias("ticker"), "benchmark")
    dates = [F.col("price_date").alias("stock_date")] if with_dates else []
    columns = ["stock_close", "market_close", *(["stock_date", "market_date"] if with_dates else [])]
    stock_bars = resampled.join(stocks, resampled["symbol"] == stocks["ticker"]).select(
        "ticker", "benchmark", "period_start", F.col("adj_close").alias("stock_close"), *dates)
    return stock_bars.unionByName(benchmark_closes(resampled, stocks, with_dates), allowMissingColumns=True) \
        .repartition(*([tasks] if tasks else []), "ticker").groupBy("ticker", "benchmark", "period_start") \
        .agg(*[F.max(c).alias(c) for c in columns])


def align_prices(resampled: DataFrame, benchmarks: DataFrame) -> DataFrame:
    """Each stock and its benchmark index on one calendar, returns taken after
    alignment: ``ticker, benchmark, period_start, stock_close, market_close,
    r_stock, r_market``. Closes are laid out by ticker once, for the common calendar
    (see :func:`common_calendar`) and for the returns.
    """
    w = Window.partitionBy("ticker").orderBy("period_start")
    return common_calendar(resampled, benchmarks).select(
        "ticker", "benchmark", "period_start", "stock_close", "market_close",
        safe_log_ratio(F.col("stock_close"), F.lag("stock_close").over(w)).alias("r_stock"),
        safe_log_ratio(F.col("market_close"), F.lag("market_close").over(w)).alias("r_market"))
