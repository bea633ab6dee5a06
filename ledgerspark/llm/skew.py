"""Joins that spread heavy keys over tasks, or shuffle few rows to select a few."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FILTER_BITS = 24    # of a table with one bit per hash value
HEAVY_PARTS = 1000   # a key is heavy if it has more than one in so many rows


def join_groups(rows: DataFrame, groups: DataFrame, key: str, spread_by: Column, parts: int = 64) -> DataFrame:
    """``rows`` joined on ``key`` with ``groups``, which has one row per key and the
    key's number of rows as ``n``.

    The rows of a heavy key go to ``parts`` tasks by a hash of ``spread_by``, each
    with its own copy of the group. There are fewer than ``HEAVY_PARTS`` such
    keys, whatever the input, so they are broadcast. ``groups`` is read three times.
    """
    total = groups.agg(F.sum("n")).first()[0] or 0
    is_heavy = F.col("n") * HEAVY_PARTS > total
    heavy = F.broadcast(groups.filter(is_heavy).select(key, F.lit(True).alias("_heavy")))
    part = F.when(F.col("_heavy"), F.pmod(F.xxhash64(spread_by), F.lit(parts))).otherwise(0).cast("int")
    copies = F.when(is_heavy, F.sequence(F.lit(0), F.lit(parts - 1))).otherwise(F.array(F.lit(0)))
    return (rows.join(heavy, key, "left").withColumn("_part", part).drop("_heavy")
            .join(groups.withColumn("_part", F.explode(copies)), [key, "_part"]).drop("_part"))


def select_rows(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """The rows whose ``key`` is in ``keys``.

    A table of ``2**FILTER_BITS`` bits, one set for each key's hash, is broadcast and
    drops most other rows before the join shuffles what is left. The table never
    grows; far more keys than bits would only make it drop fewer rows. Both joins are
    the same at every size.
    """
    place = F.shiftrightunsigned(F.xxhash64(F.col(key)), 64 - FILTER_BITS)
    bits = (keys.select(place.alias("place")).groupBy((F.col("place") / 64).cast("long").alias("_word"))
            .agg(F.expr("bit_or(shiftleft(1L, int(place % 64)))").alias("_bits")))
    placed = rows.withColumn("_place", place)
    is_set = F.expr("shiftrightunsigned(_bits, int(_place % 64)) & 1L = 1L")
    likely = placed.join(F.broadcast(bits), ((F.col("_place") / 64).cast("long") == F.col("_word")) & is_set, "left_semi")
    return likely.drop("_place").join(keys.select(key).distinct().hint("merge"), key, "left_semi")
