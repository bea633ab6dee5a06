"""Session defaults and shared-folder helpers."""

from __future__ import annotations

import math
import tempfile
import uuid
import zipfile
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

# Settings every job in this package assumes: UTC timestamps, adaptive query
# execution (runtime broadcast conversion behind a size check, skew-join
# splitting, partition coalescing) and the Parquet footer pushdowns.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "static",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

ROWS_PER_TASK = 250_000   # of narrow rows: each sort or window holds a few hundred bytes of each

_intermediates: list[str] = []   # folders written by this process


def build_session(master: str | None = None, app_name: str = "ledgerspark",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create or fetch a session with the package defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def ship_package(spark: SparkSession) -> None:
    """Send this package to the executors, once per application, so that Python
    functions run there without an installation."""
    context = spark.sparkContext
    if getattr(context, "_has_ledgerspark", False):
        return
    package = Path(__file__).resolve().parent
    archive = Path(tempfile.mkdtemp(prefix="ledgerspark-")) / "ledgerspark.zip"
    with zipfile.ZipFile(archive, "w") as out:
        for source in sorted(package.rglob("*.py")):
            out.write(source, source.relative_to(package.parent))
    context.addPyFile(str(archive))
    context._has_ledgerspark = True


def shared_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    On a local master with no folder configured (tests, a laptop) a fresh
    temporary folder is created and registered as the checkpoint folder. On a
    cluster the setting is required, since a machine-local folder would not be
    visible to other executors.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    registered = spark.sparkContext.getCheckpointDir()
    if root and not registered:
        spark.sparkContext.setCheckpointDir(root)
    root = root or registered
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder shared by the cluster")
    root = tempfile.mkdtemp(prefix="ledgerspark-")
    spark.sparkContext.setCheckpointDir(root)
    spark.conf.set("spark.checkpoint.dir", root)
    return root


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder name under the shared root for one run of a job."""
    return f"{shared_root(spark)}/ledgerspark/{name}-{uuid.uuid4().hex[:12]}"


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether a path is an existing folder, through the cluster's file system."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def tasks_for(rows: DataFrame) -> int:
    """How many tasks should share ``rows``, so that the memory of one does not grow with the table."""
    return max(rows.sparkSession.sparkContext.defaultParallelism, math.ceil(rows.count() / ROWS_PER_TASK))


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into a new folder under the shared root and return a
    DataFrame that reads it back.

    Used where one expensive intermediate result (statement facts, a merged
    statement) feeds several branches of a plan: without it every branch
    would rescan and reshuffle the raw cells. A lost executor does not force
    recomputation from the raw tables, and each branch reads only its columns.
    :func:`remove_intermediates` removes the folders.
    """
    spark = df.sparkSession
    path = scratch_path(spark, "intermediate")
    df.write.parquet(path)
    _intermediates.append(path)
    return spark.read.parquet(path)


def remove_intermediates(spark: SparkSession) -> None:
    """Remove the folders that :func:`materialize` wrote in this process. DataFrames
    returned by earlier jobs may still read them: store those results first."""
    while _intermediates:
        hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(_intermediates.pop())
        hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)
