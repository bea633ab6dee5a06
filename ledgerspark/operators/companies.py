"""Looking up companies in the registry: ticker to filer id and benchmark."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

INDEX_PREFIX = "^"


def first_matches(registry: DataFrame) -> DataFrame:
    """Per exact registry ticker, the entry with the smallest ``entry_pos``:
    ``ticker, cik, benchmark``. Tickers are compared as stored, so a
    lower-case or padded registry ticker only matches that exact text."""
    best = registry.groupBy("ticker").agg(
        F.min_by(F.struct(F.col("cik_str").alias("cik"), F.col("exchange").alias("benchmark")),
                 "entry_pos").alias("m"))
    return best.select("ticker", "m.cik", "m.benchmark")


def stock_requests(price_bars: DataFrame) -> DataFrame:
    """The distinct traded stock symbols (market indexes excluded):
    ``request``. Partial aggregation collapses repeats before the shuffle."""
    return price_bars.select(F.col("symbol").alias("request")) \
        .where(~F.col("request").startswith(INDEX_PREFIX)).distinct()


def resolve(requests: DataFrame, registry: DataFrame) -> DataFrame:
    """Each request's upper-cased symbol matched against the registry's first
    entry for that exact ticker: ``request, cik, benchmark``; NULLs when
    nothing matches. Unmatched requests stay.

    The registry side has one row per ticker, so adaptive execution
    broadcasts it when it is small and falls back to a shuffle join otherwise.
    """
    matches = first_matches(registry)
    keyed = requests.withColumn("ticker", F.upper("request"))
    return keyed.join(matches, "ticker", "left").select("request", "cik", "benchmark")


def resolve_cik(requests: DataFrame, registry: DataFrame) -> DataFrame:
    """``request, cik`` by the registry's first-match rule."""
    return resolve(requests, registry).select("request", "cik")


def resolve_benchmark(requests: DataFrame, registry: DataFrame) -> DataFrame:
    """``request, benchmark``: the market index the matched entry is measured
    against. A later entry with the same ticker is never consulted."""
    return resolve(requests, registry).select("request", "benchmark")
