"""Stores and tables round trip exactly, and rewriting them is idempotent."""

import datetime as dt
import json
import os
import tempfile

from ledgerspark.operators import upserts as up
from ledgerspark.sources import registry as rg
from ledgerspark.sources import store as so
from ledgerspark.streaming import feeds

STORE_ROWS = "cik bigint, accession string, form string, statement string, report_year int, " \
             "row_idx int, col_idx int, text string"
PRICES = "symbol string, price_date date, close double, adj_close double, volume bigint, loaded_at timestamp"


def _fresh(name):
    return os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), name)


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_statement_store_keeps_text_exactly_and_appends_once(spark):
    tricky = ['a, b', 'say "hi"', "two\nlines", "  padded  ", "", "—", "Ünïcode"]
    cells = [(1, "0000000001-21-000001", "10-K", "income", 2020, r, 0, t) for r, t in enumerate(tricky)]
    cells.append((2, "0000000002-21-000001", None, "cash", 2020, 0, 1, "x"))
    df = spark.createDataFrame(cells, STORE_ROWS)
    path = _fresh("store")
    so.append_statements(spark, df, path)
    stored = so.read_statement_store(spark, path)
    assert _rows(stored) == _rows(df.select(*so.STORE_COLUMNS))
    so.append_statements(spark, df, path)
    assert so.read_statement_store(spark, path).count() == len(cells)


def test_pending_statements_are_those_not_stored(spark):
    df = spark.createDataFrame([(1, "A", "10-K", "income", 2020, 0, 0, "x"),
                                (1, "B", "10-K", "income", 2021, 0, 0, "y")], STORE_ROWS)
    path = _fresh("store")
    so.append_statements(spark, df.where("accession = 'A'"), path)
    pending = so.pending_statements(df, so.stored_statements(spark, path))
    assert [r["accession"] for r in pending.collect()] == ["B"]


def test_published_facts_replace_only_their_company_statement(spark):
    cols = "cik bigint, accession string, form string, statement string, report_year int, " \
           "row_idx int, account string, occurrence int, fiscal_year int, amount double"
    a = spark.createDataFrame([(1, "A", "10-K", "income", 2020, 3, "Revenue", 1, 2020, 10.0)], cols)
    b = spark.createDataFrame([(2, "B", "10-K", "income", 2020, 3, "Revenue", 1, 2020, 20.0)], cols)
    path = _fresh("facts")
    so.publish_facts(a, path)
    so.publish_facts(b, path)
    assert {r["cik"] for r in so.read_published_facts(spark, path).collect()} == {1, 2}
    a2 = spark.createDataFrame([(1, "C", "10-K", "income", 2021, 3, "Revenue", 1, 2021, 12.0)], cols)
    so.publish_facts(a2, path)
    got = {(r["cik"], r["fiscal_year"]) for r in so.read_published_facts(spark, path).collect()}
    assert got == {(1, 2021), (2, 2020)}


def test_company_table_round_trip(spark):
    reg = spark.createDataFrame(
        [(0, "0", 5, " abc ", "ABC", "^IDX1"), (1, "1", 6, "DEF", "DEF", None)],
        "entry_pos bigint, reg_key string, cik_str bigint, ticker string, title string, exchange string")
    path = _fresh("companies")
    rg.write_companies(rg.read_companies(reg), path)
    rg.write_companies(rg.read_companies(reg), path)
    back = rg.read_companies(rg.read_company_table(spark, path))
    assert _rows(back) == _rows(rg.read_companies(reg))


def test_registry_json_keeps_file_order(spark):
    path = _fresh("registry.json")
    with open(path, "w") as fh:
        json.dump({"10": {"cik_str": 1001, "ticker": "ACME", "title": "A", "exchange": "^IDX0"},
                   "2": {"cik_str": 9999, "ticker": "ACME", "title": "B", "exchange": "^IDX1"}}, fh)
    rows = rg.read_registry_json(spark, path).orderBy("entry_pos").collect()
    assert [(r["entry_pos"], r["reg_key"], r["cik_str"]) for r in rows] == [(0, "10", 1001), (1, "2", 9999)]


def _deliveries(spark):
    d = dt.date(2024, 1, 2)
    t0, t1 = dt.datetime(2024, 1, 3), dt.datetime(2024, 1, 9)
    return spark.createDataFrame([
        ("ACME", d, 10.0, 9.5, 100, t0),
        ("ACME", d, 10.0, 9.7, 100, t1),        # a later correction
        ("ACME", d, 10.0, 9.7, 100, t1),        # delivered twice
        ("ACME", d + dt.timedelta(1), 11.0, None, 100, t0),
        ("^IDX0", d, 500.0, 500.0, 0, t1),
    ], PRICES)


def test_price_upserts_in_any_split_and_order_agree(spark):
    rows = _deliveries(spark)
    one = _fresh("prices")
    up.upsert_prices(spark, one, rows)
    split = _fresh("prices")
    up.upsert_prices(spark, split, rows.where("loaded_at > '2024-01-05'"))
    up.upsert_prices(spark, split, rows.where("loaded_at <= '2024-01-05'"))
    up.upsert_prices(spark, split, rows.where("loaded_at > '2024-01-05'"))
    assert _rows(up.read_price_table(spark, one)) == _rows(up.read_price_table(spark, split))
    acme = {r["price_date"].day: r["adj_close"] for r in up.read_price_table(spark, one).collect()
            if r["symbol"] == "ACME"}
    assert acme == {2: 9.7, 3: None}


def test_price_stream_restarts_without_loss_or_repeats(spark):
    rows = _deliveries(spark)
    source = _fresh("landing")
    table, checkpoint = _fresh("prices"), _fresh("checkpoint")
    rows.where("loaded_at <= '2024-01-05'").coalesce(1).write.parquet(f"{source}/part1")
    feeds.stream_price_bars(spark, f"{source}/*", table, checkpoint).awaitTermination()
    rows.where("loaded_at > '2024-01-05'").coalesce(1).write.parquet(f"{source}/part2")
    feeds.stream_price_bars(spark, f"{source}/*", table, checkpoint).awaitTermination()
    feeds.stream_price_bars(spark, f"{source}/*", table, checkpoint).awaitTermination()
    expected = _fresh("prices")
    up.upsert_prices(spark, expected, rows)
    assert _rows(up.read_price_table(spark, table)) == _rows(up.read_price_table(spark, expected))


def test_ingest_writes_manifest_and_rejects_and_a_rerun_adds_nothing(spark, sf_small):
    from ledgerspark import jobs
    path = _fresh("store")
    first = _rows(jobs.ingest_filings(spark, sf_small, path=path))
    second = _rows(jobs.ingest_filings(spark, sf_small, path=path))
    assert first == second and len(first) > 0
    manifest = spark.read.parquet(f"{path}-manifest")
    assert manifest.count() == jobs.report_urls(spark, sf_small).count()
    stored = {row[1] for row in second}
    not_landed = {r["accession"] for r in manifest.where("NOT landed").collect()}
    assert not (stored & not_landed)
    assert set(spark.read.parquet(f"{path}-rejects").columns) >= {"path", "stage", "reason"}
