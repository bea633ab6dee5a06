"""Keyed Parquet tables made of runs.

A keyed table shows one row per key: of all rows ever delivered, the one that
ranks highest under an ordering (for example the latest delivery). Merging a
batch writes its best rows as a new run, and reading picks the best per key. Once
``RUNS_PER_LEVEL`` runs of a level have gathered, the load that brought the last one
merges them into a single run of the next level, with one row per key. So a row is
rewritten a few times at most, and readers meet few rows that are no longer current.

Runs never change; the table's log names those that count. An update that is
interrupted at any point loses nothing, and repeating it, in any split or order,
changes nothing that is read. Merged runs stay on disk for those who still read them.
"""

from __future__ import annotations

from collections.abc import Callable
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerspark.sources.commits import latest, new_name, update

RUNS_PER_LEVEL = 8


def pick_per_key(rows: DataFrame, keys: list[str], order: Callable[[], Column],
                 pick: str = "max") -> DataFrame:
    """One row per key: the row with the largest (``pick='max'``) or smallest
    (``'min'``) ``order()``. Partial aggregation collapses repeats before the
    shuffle, which is keyed on the whole key."""
    others = [c for c in rows.columns if c not in keys]
    chooser = F.max_by if pick == "max" else F.min_by
    best = rows.groupBy(*keys).agg(chooser(F.struct(*others), order()).alias("__best"))
    return best.select(*keys, *[F.col(f"__best.{c}").alias(c) for c in others])


def _write_run(rows: DataFrame, path: str, partition_col: str) -> str:
    """Write rows as a new run. Spark splits a partition's rows over as many tasks as
    their size asks for, so a single busy day is not left to one of them."""
    run = new_name()
    rows.hint("rebalance", partition_col).write.partitionBy(partition_col).parquet(f"{path}/run={run}")
    return run


def _read_runs(spark: SparkSession, path: str, schema: StructType | str, runs: list[str]) -> DataFrame:
    reader = spark.read.schema(schema).option("basePath", path)
    return reader.parquet(*[f"{path}/run={run}" for run in runs]) if runs else spark.createDataFrame([], schema)


def merge_into(path: str, batch: DataFrame, keys: list[str], order: Callable[[], Column],
               partition_col: str, pick: str = "max") -> None:
    """Merge ``batch`` into the keyed table at ``path`` (created on first use).

    ``batch`` must already carry ``partition_col``, a function of the key, by
    which readers skip folders. Most loads cost what the batch holds; those that fill
    a level also merge its runs.
    """
    spark = batch.sparkSession
    run = _write_run(pick_per_key(batch, keys, order, pick), path, partition_col)
    update(spark, path, lambda content: {"runs": [*content.get("runs", []), [0, run]]})

    def merged(content: dict) -> dict | None:
        runs, level = content["runs"], 0
        while len(full := [name for at, name in runs if at == level]) >= RUNS_PER_LEVEL:
            rows = pick_per_key(_read_runs(spark, path, batch.schema, full), keys, order, pick)
            runs = [r for r in runs if r[0] != level] + [[level + 1, _write_run(rows, path, partition_col)]]
            level += 1
        return {"runs": runs} if level else None

    update(spark, path, merged)


def read_keyed(spark: SparkSession, path: str, schema: StructType | str, keys: list[str],
               order: Callable[[], Column], columns: list[str], pick: str = "max") -> DataFrame:
    """The table's current rows. The schema is given, so a table that has only
    received empty batches, or none, is read as an empty one."""
    runs = [name for _, name in latest(spark, path)[1].get("runs", [])]
    return pick_per_key(_read_runs(spark, path, schema, runs), keys, order, pick).select(*columns)
