"""How stocks moved when their companies filed a report."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerspark.functions.numeric import safe_log_ratio
from ledgerspark.operators import prices as px
from ledgerspark.session import tasks_for


def daily_closes(calendar: DataFrame) -> DataFrame:
    """One row per stock: ``ticker`` and ``closes``, its benchmark's trading days in order, each
    with the closes of both and their log returns since the day before."""
    by_day = Window.partitionBy("ticker").orderBy("period_start")
    stock, market = F.col("stock_close"), F.col("market_close")
    return calendar.where(market.isNotNull()).select(
        "ticker", F.struct(
            F.col("period_start").alias("day"), stock.alias("stock"), market.alias("market"),
            safe_log_ratio(stock, F.lag(stock).over(by_day)).alias("r_stock"),
            safe_log_ratio(market, F.lag(market).over(by_day)).alias("r_market")).alias("close")) \
        .groupBy("ticker").agg(F.sort_array(F.collect_list("close")).alias("closes"))


def reactions(calendar: DataFrame, dates: DataFrame, days: int, window: int) -> DataFrame:
    """For each of the ``dates`` (``ticker, filed``, no row twice): what the stock and its
    benchmark returned over ``days`` trading days from the last one before it, and the stock's
    beta over the ``window`` trading days up to that one.

    Betas look back only, and only those days are summed that a date asks for. A stock's
    dates meet its closes as one row, and all steps work on them where they lie.
    """
    asked = dates.groupBy("ticker").agg(F.collect_list("filed").alias("dates"))
    before = F.size(F.filter("closes", lambda c: c["day"] < F.col("filed")))
    found = daily_closes(calendar).join(asked, "ticker").select("ticker", "closes", F.explode("dates").alias("filed")) \
        .withColumn("start", before).where((F.col("start") > 0) & (F.size("closes") >= F.col("start") + max(days, 1))) \
        .withColumn("a", F.get("closes", F.col("start") - 1)).withColumn("b", F.get("closes", F.col("start") - 1 + days))
    first = F.greatest(F.col("start") - window, F.lit(0))
    returns = found.select(
        "ticker", "filed", F.col("a.day").alias("start_date"), F.col("b.day").alias("end_date"),
        safe_log_ratio(F.col("b.stock"), F.col("a.stock")).alias("stock_return"),
        safe_log_ratio(F.col("b.market"), F.col("a.market")).alias("market_return"),
        F.explode(F.slice("closes", first + 1, F.col("start") - first)).alias("past"))
    r_stock, r_market = F.col("past.r_stock"), F.col("past.r_market")
    same = ["start_date", "end_date", "stock_return", "market_return"]
    return returns.groupBy("ticker", "filed").agg(
        *[F.first(c).alias(c) for c in same], F.covar_samp(r_stock, r_market).alias("covariance"),
        F.var_samp(r_market).alias("variance"), F.count(F.when(r_stock.isNotNull(), r_market)).alias("n_returns")) \
        .withColumn("beta", F.try_divide("covariance", F.when(F.col("variance") != 0, F.col("variance"))))


def filing_reactions(price_bars: DataFrame, stocks: DataFrame, filings: DataFrame, form: str = "10-K",
                     days: int = 5, window: int = 250) -> DataFrame:
    """Each stock's return beyond its market's from the last trading day before a filing to
    the ``days``-th one after that: ``ticker, cik, accession, filed, start_date,
    end_date, stock_return, market_return, beta, n_returns, abnormal_return``.

    ``stocks`` holds ``request, cik, benchmark``. The market's part is its return times
    the stock's beta of the ``window`` trading days before.
    """
    closes = px.read_prices(price_bars).where("adj_close > 0").withColumn("period_start", F.col("price_date"))
    wanted = filings.where(F.col("form") == form).select("cik", "accession", "filed") \
        .join(stocks.where("benchmark is not null").select(F.col("request").alias("ticker"), "cik"), "cik")
    # Filings of one day share its figures and meet them by equality, so that a company with very many can be split.
    tasks = tasks_for(price_bars)
    dates = wanted.select("ticker", "filed").distinct().repartition(tasks, "ticker")
    dated = reactions(px.common_calendar(closes, stocks, tasks=tasks), dates, days, window)
    return wanted.join(dated, ["ticker", "filed"]).select(
        "ticker", "cik", "accession", "filed", "start_date", "end_date", "stock_return", "market_return", "beta", "n_returns",
        (F.col("stock_return") - F.col("beta") * F.col("market_return")).alias("abnormal_return"))
