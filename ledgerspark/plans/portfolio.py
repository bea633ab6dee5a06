"""The mix of a market's stocks with the most excess return per unit of risk."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.operators import macro as mc
from ledgerspark.operators import prices as px
from ledgerspark.operators import risk as rk
from ledgerspark.operators.ranking import running_sums
from ledgerspark.plans import risk as rp
from ledgerspark.session import materialize

LEAST_VARIANCE = 1e-12   # below it a stock moves exactly with its market


def stock_moments(aligned: DataFrame, min_returns: int = 24) -> DataFrame:
    """Per stock with a beta and enough complete pairs of returns: ``benchmark, ticker, beta,
    mean_return, own_variance``, the latter being that of its return beyond beta times the market's."""
    stock = F.when(F.col("r_market").isNotNull(), F.col("r_stock"))
    market = F.when(F.col("r_stock").isNotNull(), F.col("r_market"))
    x = aligned.groupBy("ticker").agg(
        F.first("benchmark", ignorenulls=True).alias("benchmark"), F.covar_samp("r_stock", "r_market").alias("covariance"),
        F.var_samp("r_market").alias("all_variance"), F.var_samp(market).alias("market_variance"),
        F.var_samp(stock).alias("stock_variance"), F.avg(stock).alias("mean_return"), F.count(stock).alias("n"))
    b = F.try_divide("covariance", F.when(F.col("all_variance") != 0, F.col("all_variance")))
    own = F.col("stock_variance") + F.col("beta") * (F.col("beta") * F.col("market_variance") - 2 * F.col("covariance"))
    return x.withColumn("beta", b).withColumn("own_variance", own) \
        .where(F.col("beta").isNotNull() & (F.col("n") >= min_returns) & (F.col("own_variance") >= LEAST_VARIANCE)) \
        .select("benchmark", "ticker", "beta", "mean_return", "own_variance")


def best_weights(stocks: DataFrame, markets: DataFrame) -> DataFrame:
    """Add the ``weight`` of each stock in the best long-only mix of its benchmark's stocks.

    ``markets`` holds ``benchmark, variance, risk_free`` (of one period). Stocks only move
    together through their market, so a stock's share of the best mix is proportional to
    ``(excess - beta * cutoff) / own_variance``, or 0 where that is negative. The cutoff is
    the market risk of the mix itself: ``variance`` times the sum of ``beta * share``.
    That sum never grows with the cutoff, and changes its form only where a stock
    enters or leaves, at ``excess / beta``. Running sums over the stocks in that
    order therefore give the one cutoff that fits, for markets of any size.
    """
    x = stocks.join(markets.where("variance is not null and risk_free is not null"), "benchmark") \
        .withColumn("excess", F.col("mean_return") - F.col("risk_free")) \
        .withColumn("gain", F.col("beta") * F.col("excess") / F.col("own_variance")) \
        .withColumn("load", F.col("beta") * F.col("beta") / F.col("own_variance"))
    x = materialize(x)
    # Below all turning points the stocks of positive beta are in. On the way up they leave, and the others enter.
    leaves = F.when(F.col("beta") > 0, F.lit(-1.0)).otherwise(F.lit(1.0))
    turns = running_sums(
        x.where("beta != 0").select("benchmark", "ticker", "variance", (F.col("excess") / F.col("beta")).alias("turn"),
                                    (leaves * F.col("gain")).alias("gain"), (leaves * F.col("load")).alias("load")),
        "benchmark", ["turn", "ticker"], {"gain_change": "gain", "load_change": "load"})
    start = x.groupBy("benchmark").agg(
        F.first("variance").alias("v"), *[F.sum(F.when(F.col("beta") > 0, F.col(c)).otherwise(0.0)).alias(f"{c}_start") for c in ("gain", "load")])

    def cutoff(gain, load):
        return F.col("v") * gain / (1 + F.col("v") * load)

    after = turns.join(start, "benchmark").withColumn("cutoff", cutoff(
        F.col("gain_start") + F.col("gain_change"), F.col("load_start") + F.col("load_change")))
    reached = after.where("turn <= cutoff").groupBy("benchmark").agg(
        F.max_by("cutoff", F.struct("turn", "ticker")).alias("reached"))
    rough = start.join(reached, "benchmark", "left").select(
        "benchmark", F.coalesce("reached", cutoff(F.col("gain_start"), F.col("load_start"))).alias("rough"))
    # Running sums lose digits where a stock of tiny variance has left; the stocks that stay are summed anew.
    held = materialize(x.join(rough, "benchmark").withColumn("is_held", F.col("excess") > F.col("beta") * F.col("rough")))
    exact = held.groupBy("benchmark").agg(F.first("variance").alias("v"), *[
        F.sum(F.when(F.col("is_held"), F.col(c)).otherwise(0.0)).alias(f"{c}_held") for c in ("gain", "load")]) \
        .select("benchmark", cutoff(F.col("gain_held"), F.col("load_held")).alias("cutoff"))
    share = F.greatest((F.col("excess") - F.col("beta") * F.col("cutoff")) / F.col("own_variance"), F.lit(0.0))
    shares = held.join(exact, "benchmark").withColumn("share", share)
    totals = shares.groupBy("benchmark").agg(F.sum("share").alias("total"), F.max("excess").alias("best"))
    return shares.join(totals.where("best > 0 and total > 0"), "benchmark") \
        .select(*stocks.columns, (F.col("share") / F.col("total")).alias("weight"))


def optimal_portfolio(price_bars: DataFrame, registry: DataFrame, macro_obs: DataFrame,
                      as_of: dt.date = rp.DEFAULT_AS_OF, min_returns: int = 24) -> DataFrame:
    """Per benchmark, the long-only mix of its stocks that maximises excess return over standard
    deviation: ``benchmark, ticker, beta, mean_return, own_variance, weight``.

    Markets in which no stock's mean return exceeds the monthly risk-free rate have no rows.
    """
    closes = materialize(rp.resampled(price_bars, as_of))
    stocks = stock_moments(rp.aligned(price_bars, registry, as_of, closes=closes), min_returns)
    rate = mc.risk_free_rate(mc.read_macro_series(macro_obs), as_of=as_of) \
        .select(F.lit(1).alias("one"), (F.col("risk_free_textbook") / rk.PERIODS_PER_YEAR["month"]).alias("risk_free"))
    markets = px.log_returns(closes).groupBy(F.col("symbol").alias("benchmark")).agg(F.var_samp("log_return").alias("variance")) \
        .withColumn("one", F.lit(1)).join(F.broadcast(rate), "one").drop("one")
    return best_weights(stocks, markets)
