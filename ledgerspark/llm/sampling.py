"""Bounded training samples of labelled documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

STEPS = 1_000_000


def bounded_per_label(rows: DataFrame, label: str, id_column: str, most: int) -> DataFrame:
    """At most ``most`` rows of each label, chosen by a hash of ``id_column``.

    The same rows are chosen in every run. Labels are counted first, so that
    a hash threshold leaves little more than the wanted number of each before
    any rows are ranked, however common a label is.
    """
    counts = {r[0]: r[1] for r in rows.groupBy(label).count().collect() if r[0] is not None}
    if not counts:
        return rows.limit(0)
    step = F.pmod(F.xxhash64(F.col(id_column).cast("string")), F.lit(STEPS))
    wanted = F.lit(False)
    for value, n in sorted(counts.items(), key=lambda x: str(x[0])):
        threshold = STEPS if n <= 2 * most else int(STEPS * min(1.0, 1.5 * most / n)) + 1
        wanted = wanted | ((F.col(label) == F.lit(value)) & (step < threshold))
    order = Window.partitionBy(label).orderBy(F.xxhash64(F.col(id_column).cast("string")), id_column)
    return (rows.filter(wanted).withColumn("_rank", F.row_number().over(order))
            .filter(F.col("_rank") <= most).drop("_rank"))
