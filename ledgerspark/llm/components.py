"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.session import scratch_path


def stored(rows: DataFrame, name: str) -> DataFrame:
    """Write rows to a new folder that all executors share and read them back."""
    path = scratch_path(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, its least reachable node, for links ``a``, ``b``.

    Every round each node takes the least label around it, then that label's
    own label, so that distances halve. Rounds end when nothing changes.
    """
    both = stored(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    labels = stored(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.col("node")).alias("label")), "labels")
    while True:
        near = both.join(labels, F.col("b") == F.col("node")).groupBy("a").agg(F.min("label").alias("least"))
        better = labels.join(near, F.col("node") == F.col("a")).select(
            "node", F.col("label").alias("old"), F.least("label", "least").alias("label"))
        of = labels.select(F.col("node").alias("top"), F.col("label").alias("above"))
        found = stored(better.join(of, F.col("label") == F.col("top"), "left").select(
            "node", "old", F.least("label", F.coalesce("above", "label")).alias("label")), "labels")
        labels = found.select("node", "label")
        if found.filter("old != label").isEmpty():
            return labels.withColumnRenamed("label", "component")
