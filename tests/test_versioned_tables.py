"""Tables that a log holds together: two writers at once, writers that stop midway, and what each load costs."""

import datetime as dt
import os
import tempfile
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from ledgerspark.operators import upserts as up
from ledgerspark.sources import commits, keyed
from ledgerspark.sources import store as so

CELLS = "cik bigint, accession string, form string, statement string, report_year int, row_idx int, col_idx int, text string"
FACTS = "cik bigint, accession string, form string, statement string, report_year int, row_idx int, account string, " \
        "occurrence int, fiscal_year int, amount double"


class Stopped(Exception):
    pass


def _fresh():
    return os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "table")


def _cells(spark, accessions):
    return spark.createDataFrame([(1, a, "10-K", "income", 2020, 0, i, t) for a in accessions for i, t in enumerate("xy")], CELLS)


def _facts(spark, *rows):
    return spark.createDataFrame([(cik, "A", "10-K", "income", 2020, i, "Revenue", 1, 2020, amount)
                                  for i, (cik, amount) in enumerate(rows)], FACTS)


def _amounts(spark, path):
    return {r.cik: r.amount for r in so.read_published_facts(spark, path).collect()}


def _bars(spark, day, symbols, loaded):
    return spark.range(symbols).select(
        F.format_string("S%06d", "id").alias("symbol"), F.lit(day).alias("price_date"), F.lit(1.0).alias("close"),
        (F.col("id") + F.lit(float(loaded))).alias("adj_close"), F.lit(0).cast("long").alias("volume"),
        F.lit(dt.datetime(2024, 1, 1) + dt.timedelta(loaded)).alias("loaded_at"))


def _stop(*_):
    raise Stopped


def test_a_number_is_taken_once(spark):
    path = _fresh()
    assert commits.latest(spark, path) == (0, {})
    assert commits.write_once(spark, f"{path}/_log/{1:012d}", '{"a": 1}')
    assert not commits.write_once(spark, f"{path}/_log/{1:012d}", '{"a": 2}')
    assert commits.latest(spark, path) == (1, {"a": 1})


def test_two_writers_store_no_statement_twice(spark):
    path, calls = _fresh(), []

    def slow(stored):
        calls.append(1)
        if len(calls) == 1:   # the other writer is done before this one
            so.append_statements(spark, _cells(spark, "BC"), path)
        return so.pending_statements(_cells(spark, "AB"), stored)

    so.append_load(spark, path, slow)
    assert len(calls) == 2
    stored = sorted((r.accession, r.text) for r in so.read_statement_store(spark, path).collect())
    assert stored == [(a, t) for a in "ABC" for t in "xy"]


def test_a_run_lists_no_files_of_earlier_loads(spark):
    path = _fresh()
    so.append_statements(spark, _cells(spark, "A"), path)
    load = next(Path(path).glob("load=*"))
    load.rename(load.with_name("elsewhere"))   # a run that looked for the cells would fail
    so.append_statements(spark, _cells(spark, "AB"), path)
    assert {r.accession for r in so.stored_statements(spark, path).collect()} == {"A", "B"}


def test_replacing_a_company_keeps_the_others_of_its_bucket(spark, monkeypatch):
    path = _fresh()
    so.publish_facts(_facts(spark, (1, 10.0), (2, 20.0), (3, 30.0)), path, buckets=1)
    so.publish_facts(_facts(spark, (2, 21.0)), path, buckets=5)
    assert _amounts(spark, path) == {1: 10.0, 2: 21.0, 3: 30.0}
    with monkeypatch.context() as patch:
        patch.setattr(commits, "write_once", _stop)
        with pytest.raises(Stopped):
            so.publish_facts(_facts(spark, (1, 99.0)), path)
    assert _amounts(spark, path) == {1: 10.0, 2: 21.0, 3: 30.0}


def test_publishing_rewrites_only_the_buckets_it_touches(spark):
    path = _fresh()
    so.publish_facts(_facts(spark, *((cik, 1.0) for cik in range(40))), path, buckets=8)
    before = commits.latest(spark, path)[1]["folders"]
    so.publish_facts(_facts(spark, (7, 2.0)), path)
    after = commits.latest(spark, path)[1]["folders"]
    assert sum(after[b] != before[b] for b in before) == 1
    assert _amounts(spark, path) == {cik: 2.0 if cik == 7 else 1.0 for cik in range(40)}


def test_loads_merge_runs_and_a_stop_in_between_loses_nothing(spark, monkeypatch):
    monkeypatch.setattr(keyed, "RUNS_PER_LEVEL", 3)
    path, day = _fresh(), dt.date(2024, 5, 2)
    for loaded in range(8):
        up.upsert_prices(spark, path, _bars(spark, day, 5, loaded))
    assert sorted(level for level, _ in commits.latest(spark, path)[1]["runs"]) == [0, 0, 1, 1]
    written = commits.write_once
    with monkeypatch.context() as patch:   # the load is done, the merge of all runs is not
        patch.setattr(commits, "write_once", lambda s, p, text: _stop() if '[2, ' in text else written(s, p, text))
        with pytest.raises(Stopped):
            up.upsert_prices(spark, path, _bars(spark, day, 5, 8))
    newest = {f"S{i:06d}": 8.0 + i for i in range(5)}
    assert {r.symbol: r.adj_close for r in up.read_price_table(spark, path).collect()} == newest
    up.upsert_prices(spark, path, _bars(spark, day, 2, 1))   # an old delivery again
    assert {r.symbol: r.adj_close for r in up.read_price_table(spark, path).collect()} == newest
    runs = commits.latest(spark, path)[1]["runs"]
    assert [level for level, _ in runs] == [0, 2] or [level for level, _ in runs] == [2]
    stored = spark.read.parquet(*[f"{path}/run={name}" for level, name in runs if level == 2])
    assert stored.count() == 5


def test_a_busy_day_is_written_by_several_tasks(spark):
    path = _fresh()
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(size)
    spark.conf.set(size, "1m")
    try:
        up.upsert_prices(spark, path, _bars(spark, dt.date(2024, 5, 2), 400_000, 0))
    finally:
        spark.conf.set(size, before)
    assert len(list(Path(path).glob("run=*/price_month=202405/*.parquet"))) > 1
    assert up.read_price_table(spark, path).count() == 400_000
