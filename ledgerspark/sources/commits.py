"""Tables made of folders that never change, and a log that says which of them count.

A writer first writes new folders beside those in use and then adds one small entry
to the table's log, which names every folder that counts from then on. Readers see
either the old state or the new one. Entries are numbered and each number can be
taken once, so of two writers that began from the same state the second notices and
starts again from the first one's. A writer that stops midway leaves folders that no
entry names and that nobody reads.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

LOG = "_log"


def new_name() -> str:
    """A name for a folder that no other writer takes."""
    return uuid.uuid4().hex[:16]


def _file_system(spark: SparkSession, path: str):
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def write_once(spark: SparkSession, path: str, text: str) -> bool:
    """Create a small file whole, in one step; False if there is one of that name."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    fs, target = _file_system(spark, path)
    draft = jvm.org.apache.hadoop.fs.Path(target.getParent(), f"_{new_name()}")
    out = fs.create(draft, False)
    out.write(bytearray(text.encode()))
    out.close()
    rename = jvm.org.apache.hadoop.fs.Options.Rename
    options = spark.sparkContext._gateway.new_array(rename, 0)
    try:
        jvm.org.apache.hadoop.fs.FileContext.getFileContext(fs.getUri(), conf).rename(
            fs.makeQualified(draft), fs.makeQualified(target), options)
    except Py4JJavaError as error:
        fs.delete(draft, False)
        if error.java_exception.getClass().getSimpleName() != "FileAlreadyExistsException":
            raise
        return False
    return True


def latest(spark: SparkSession, path: str) -> tuple[int, dict]:
    """The number and content of the last entry of the table at ``path``; ``(0, {})`` without one."""
    fs, log = _file_system(spark, f"{path}/{LOG}")
    if not fs.exists(log):
        return 0, {}
    names = [status.getPath().getName() for status in fs.listStatus(log)]
    number = max((int(name) for name in names if name.isdigit()), default=0)
    if not number:
        return 0, {}
    return number, json.loads(spark.read.text(f"{path}/{LOG}/{number:012d}", wholetext=True).first()[0])


def update(spark: SparkSession, path: str, change: Callable[[dict], dict | None]) -> None:
    """Replace the table's content by ``change`` of it, in one step.

    ``change`` is called again with the newer content when another writer was
    first. It returns None where there is nothing to do.
    """
    while True:
        number, content = latest(spark, path)
        changed = change(content)
        if changed is None or write_once(spark, f"{path}/{LOG}/{number + 1:012d}", json.dumps(changed)):
            return
