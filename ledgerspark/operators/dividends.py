"""Adjusted closes from closes, dividends and splits."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerspark.operators.prices import delivery_order

CLOSE, DIVIDEND, SPLIT = "close", "dividend", "split"


def adjusted_closes(price_bars: DataFrame, price_events: DataFrame) -> DataFrame:
    """Every close, lowered by the dividends paid since:
    ``symbol, price_date, close, adjusted_close``.

    Of each price and event the latest delivery counts; an event without a
    positive amount, or after the symbol's last price, is none. Closes are stated
    in today's shares and dividends as paid, so a dividend is divided by the splits
    after it. It then lowers all earlier closes by its part of the last positive close
    before it. A dividend without such a close, or as large as it, changes nothing.

    Prices and events are laid out by symbol once; a symbol has at most one row a day.
    """
    bars = price_bars.select("symbol", F.col("price_date").alias("day"), F.lit(CLOSE).alias("kind"),
                             F.col("close").alias("amount"), delivery_order().alias("delivery"))
    events = price_events.select("symbol", F.col("ex_date").alias("day"), "kind", "amount",
                                 F.struct("loaded_at", F.col("amount").isNotNull(), "amount").alias("delivery"))

    def latest(kind: str) -> F.Column:
        return F.max_by("amount", F.when(F.col("kind") == kind, F.col("delivery"))).alias(kind)

    days = bars.union(events).repartition("symbol").groupBy("symbol", "day").agg(
        latest(CLOSE), latest(DIVIDEND), latest(SPLIT), F.max(F.col("kind") == CLOSE).alias("has_price"))
    symbol = Window.partitionBy("symbol")
    before = symbol.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    after = symbol.orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, -1)

    def product_after(factor: F.Column) -> F.Column:
        return F.coalesce(F.product(factor).over(after), F.lit(1.0))

    known = days.withColumn("last_day", F.max(F.when(F.col("has_price"), F.col("day"))).over(symbol)) \
        .where(F.col("day") <= F.col("last_day")) \
        .withColumn("previous", F.last(F.when(F.col(CLOSE) > 0, F.col(CLOSE)), ignorenulls=True).over(before)) \
        .withColumn("later_splits", product_after(F.when(F.col(SPLIT) > 0, F.col(SPLIT))))
    factor = 1 - F.try_divide(F.try_divide(DIVIDEND, "later_splits"), "previous")
    return known.withColumn("factor", F.when((F.col(DIVIDEND) > 0) & (factor > 0), factor)) \
        .withColumn("adjusted_close", F.col(CLOSE) * product_after(F.col("factor"))) \
        .where("has_price").select("symbol", F.col("day").alias("price_date"), CLOSE, "adjusted_close")
