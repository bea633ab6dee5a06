"""Projecting statements forward at each company's latest revenue growth."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerspark.functions.numeric import WHOLE_DOUBLE_LIMIT


def forecast_periods(statement: DataFrame, periods: int = 5) -> DataFrame:
    """Per company, its historical fiscal years plus the next ``periods`` years:
    ``cik, fiscal_year, is_forecast``."""
    if periods < 0:
        raise ValueError("periods must be >= 0")
    history = statement.select("cik", "fiscal_year").distinct() \
        .withColumn("is_forecast", F.lit(False))
    last = statement.groupBy("cik").agg(F.max("fiscal_year").alias("last_year"))
    ahead = last.select("cik", F.explode(F.expr(
        f"transform(array_repeat(0, {int(periods)}), (x, i) -> last_year + i + 1)")).alias("fiscal_year"))
    return history.unionByName(ahead.withColumn("is_forecast", F.lit(True)))


def projection(seed: str, factor: str, periods: int) -> Column:
    # v[k] = ceil(v[k-1] * factor), rounded every year; values at or beyond
    # 2**52 (and NaN) are left unrounded.
    step = (f"CASE WHEN isnan(acc[size(acc) - 1] * {factor}) "
            f"OR abs(acc[size(acc) - 1] * {factor}) >= {WHOLE_DOUBLE_LIMIT!r}D "
            f"THEN acc[size(acc) - 1] * {factor} "
            f"ELSE CAST(ceil(acc[size(acc) - 1] * {factor}) AS DOUBLE) END")
    return F.expr(
        f"slice(aggregate(array_repeat(0, {int(periods)}), array(CAST({seed} AS DOUBLE)), "
        f"(acc, x) -> concat(acc, array({step}))), 2, {int(periods)})")


def forecast_accounts(statement: DataFrame, growth: DataFrame, periods: int = 5) -> DataFrame:
    """Grow every account from its amount at the last fiscal year by
    ``f = 1 + g`` per year, rounding up each year (not ``ceil(v0 * f**k)``).
    ``growth`` is :func:`latest_growth` output; a missing or NULL growth gives
    NULL amounts. Output: ``cik, account, occurrence, line_no, fiscal_year, amount``.
    """
    if periods < 0:
        raise ValueError("periods must be >= 0")
    keys = ["cik", "account", "occurrence"] + (["line_no"] if "line_no" in statement.columns else [])
    seeds = statement.groupBy(*keys).agg(
        F.max("fiscal_year").alias("last_year"),
        F.max_by("amount", "fiscal_year").alias("seed"))
    factors = growth.select("cik", (F.lit(1.0) + F.col("growth")).alias("factor"))
    x = seeds.join(factors, "cik", "left")
    values = F.when(F.col("factor").isNull(), F.expr(f"array_repeat(CAST(NULL AS DOUBLE), {int(periods)})")) \
        .otherwise(projection("seed", "factor", periods))
    out = x.select(*keys, "last_year", F.posexplode(values).alias("k", "amount"))
    return out.select(*keys, (F.col("last_year") + F.col("k") + 1).cast("int").alias("fiscal_year"), "amount")
