"""From price bars, the registry and macro series to beta and CAPM."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.operators import companies as co
from ledgerspark.operators import macro as mc
from ledgerspark.operators import prices as px
from ledgerspark.operators import risk as rk
from ledgerspark.session import materialize

DEFAULT_AS_OF = dt.date(2026, 10, 1)


def resampled(price_bars: DataFrame, as_of: dt.date = DEFAULT_AS_OF, years: int = 5,
              interval: str = "month") -> DataFrame:
    """Clean closes in the lookback window, one per symbol and interval."""
    window = px.lookback_window(px.read_prices(price_bars), as_of, years)
    return px.resample_prices(window, interval)


def benchmarks(price_bars: DataFrame, registry: DataFrame) -> DataFrame:
    """Each traded stock's benchmark index: one row per traded stock. Both
    sides of the alignment use the same plan, so its shuffle is reused."""
    return co.resolve_benchmark(co.stock_requests(price_bars), registry)


def aligned(price_bars: DataFrame, registry: DataFrame, as_of: dt.date = DEFAULT_AS_OF,
            years: int = 5, interval: str = "month",
            closes: DataFrame | None = None) -> DataFrame:
    """Stocks and their benchmarks on one calendar. The resampled closes feed
    both the stock and the index side, so they are computed once (or passed
    in as ``closes``) rather than read from the price table twice."""
    if closes is None:
        closes = materialize(resampled(price_bars, as_of, years, interval))
    return px.align_prices(closes, benchmarks(price_bars, registry))


def market_returns(price_bars: DataFrame, as_of: dt.date = DEFAULT_AS_OF, years: int = 5,
                   interval: str = "month", closes: DataFrame | None = None) -> DataFrame:
    if closes is None:
        closes = resampled(price_bars, as_of, years, interval)
    return rk.market_return(px.log_returns(closes))


def capm(price_bars: DataFrame, registry: DataFrame, macro_obs: DataFrame,
         as_of: dt.date = DEFAULT_AS_OF, years: int = 5, interval: str = "month") -> DataFrame:
    """Beta, market return, risk-free rates and CAPM expected return per stock.
    The price table is read once into resampled closes that serve both the
    betas and the market returns."""
    closes = materialize(resampled(price_bars, as_of, years, interval))
    betas = rk.beta(aligned(price_bars, registry, as_of, years, interval, closes))
    market = market_returns(price_bars, as_of, years, interval, closes)
    rates = mc.risk_free_rate(mc.read_macro_series(macro_obs), as_of=as_of)
    return rk.capm(betas, market, rates, interval)


def capm_by_interval(price_bars: DataFrame, registry: DataFrame, macro_obs: DataFrame,
                     as_of: dt.date = DEFAULT_AS_OF, years: int = 5,
                     intervals: tuple[str, ...] = ("day", "week", "month")) -> DataFrame:
    """Beta and CAPM per stock and interval, whatever the benchmark's symbol.
    The cleaned closes are computed once and resampled to each interval."""
    window = materialize(px.lookback_window(px.read_prices(price_bars), as_of, years))
    stocks = benchmarks(price_bars, registry)
    rates = mc.risk_free_rate(mc.read_macro_series(macro_obs), as_of=as_of)
    parts = []
    for interval in intervals:
        closes = px.resample_prices(window, interval)
        market = rk.benchmark_return(px.log_returns(closes))
        rows = rk.capm(rk.beta(px.align_prices(closes, stocks)), market, rates, interval)
        parts.append(rows.select("ticker", F.lit(interval).alias("interval"), *rows.columns[1:]))
    return reduce(DataFrame.unionByName, parts)
