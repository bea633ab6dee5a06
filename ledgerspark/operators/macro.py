"""Macroeconomic series: latest vintages, last observations, inflation and
the risk-free rate."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.functions.text import parse_number

CPI = "CPIAUCSL"     # consumer price index
TBILL = "TB3MS"      # three-month bill rate, annual percentage
DEFAULT_SERIES = (CPI, TBILL)
DEFAULT_AS_OF = dt.date(2026, 10, 1)
DEFAULT_BASE = dt.date(1983, 8, 1)


def latest_vintages(macro_obs: DataFrame) -> DataFrame:
    """Per ``(series_id, obs_date)`` the value text of the latest published
    vintage, with its ``realtime_start``."""
    best = macro_obs.groupBy("series_id", "obs_date").agg(
        F.max_by(F.struct("value", "realtime_start"), "realtime_start").alias("v"))
    return best.select("series_id", "obs_date", F.col("v.value").alias("value"),
                       F.col("v.realtime_start").alias("realtime_start"))


def read_macro_series(macro_obs: DataFrame, series: tuple[str, ...] = DEFAULT_SERIES) -> DataFrame:
    """Latest-vintage monthly values of the chosen series as doubles (NULL for
    the missing-value marker): ``series_id, obs_date, value``. The series
    filter is applied before the aggregation and reaches the Parquet scan."""
    chosen = macro_obs.where(F.col("series_id").isin(*series))
    latest = latest_vintages(chosen)
    return latest.select("series_id", "obs_date", parse_number(F.col("value")).alias("value"))


def latest_observation(series: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Per series, the observation with the largest ``obs_date <= as_of``,
    kept even when its value is NULL: ``series_id, obs_date, value``."""
    upto = series.where(F.col("obs_date") <= F.lit(as_of))
    last = upto.groupBy("series_id").agg(
        F.max_by(F.struct("obs_date", "value"), "obs_date").alias("o"))
    return last.select("series_id", "o.obs_date", "o.value")


def _inflation_terms(series: DataFrame, base_date: dt.date, as_of: dt.date) -> list:
    """Aggregate expressions over the series table: the CPI value at exactly
    ``base_date`` and the last CPI observation on or before ``as_of``."""
    is_cpi = F.col("series_id") == CPI
    upto = is_cpi & (F.col("obs_date") <= F.lit(as_of))
    return [
        F.max(F.when(is_cpi & (F.col("obs_date") == F.lit(base_date)), F.col("value"))).alias("base"),
        F.max_by(F.col("value"), F.when(upto, F.col("obs_date"))).alias("latest"),
        F.max(F.when(upto, F.col("obs_date"))).alias("latest_date"),
    ]


def _inflation() -> F.Column:
    base = F.when(F.col("base") != 0, F.col("base"))
    return F.try_divide(F.col("latest") - base, base)


def inflation_rate(series: DataFrame, base_date: dt.date = DEFAULT_BASE,
                   as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Cumulative CPI inflation ``(latest - base) / base`` from the value at
    exactly ``base_date`` to the last observation on or before ``as_of``.
    One row: ``base_date, latest_date, inflation``; NULL inflation when the
    base is absent, NULL or 0, or the latest value is NULL. A single global
    aggregate, partially aggregated in every task."""
    agg = series.agg(*_inflation_terms(series, base_date, as_of))
    return agg.select(F.lit(base_date).alias("base_date"), "latest_date",
                      _inflation().alias("inflation"))


def risk_free_rate(series: DataFrame, base_date: dt.date = DEFAULT_BASE,
                   as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """The risk-free rate from the latest bill rate ``t`` (a percentage) and
    cumulative inflation ``i``, in two forms. One row:
    ``tbill, inflation, risk_free_as_written, risk_free_textbook``.

    ``risk_free_as_written`` is ``1 + t + i``, which is how the historical
    formula ``1 + t / 1 + i`` evaluates; it mixes a percentage with a
    fraction and is kept only for comparison. ``risk_free_textbook`` is the
    nominal rate as a fraction, ``t / 100``. Both series are read in one
    global aggregate, so no join is needed.
    """
    bill_upto = (F.col("series_id") == TBILL) & (F.col("obs_date") <= F.lit(as_of))
    agg = series.agg(F.max_by(F.col("value"), F.when(bill_upto, F.col("obs_date"))).alias("tbill"),
                     *_inflation_terms(series, base_date, as_of))
    x = agg.select("tbill", _inflation().alias("inflation"))
    t, i = F.col("tbill"), F.col("inflation")
    return x.select("tbill", "inflation",
                    (F.lit(1.0) + t + i).alias("risk_free_as_written"),
                    (t / F.lit(100.0)).alias("risk_free_textbook"))


def monthly_bill_rates(series: DataFrame, months: DataFrame) -> DataFrame:
    """The textbook risk-free rate at the end of each ``month`` (its first day):
    ``month, risk_free_textbook``, from the last observation dated by then.

    The observations, one a month, meet each distinct month as one array.
    """
    bills = series.where(F.col("series_id") == TBILL).agg(
        F.lit(1).alias("one"), F.collect_list(F.struct("obs_date", "value")).alias("bills"))
    known = F.filter("bills", lambda b: b["obs_date"] <= F.last_day("month"))
    return months.select("month").distinct().withColumn("one", F.lit(1)).join(bills, "one") \
        .select("month", (F.array_max(known)["value"] / 100).alias("risk_free_textbook"))
