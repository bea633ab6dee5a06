"""Archives read back record by record. All pages are made up for the tests."""

import hashlib

import pyarrow.fs as pafs
import zstandard

from ledgerspark.llm import warc
from ledgerspark.session import scratch_path

SCHEMA = "page_id long, url string, html string, digest string, n int"


def made_up_pages():
    long = "<html><p>" + "é to be archived " * 20
    rows = [(i, f"http://a.example/{i}?q=a b\n", f"<html><body>{'page %d ' % (i % 17) * 30}</body></html>") for i in range(60)]
    rows += [(100, None, None), (101, "http://b.example/ä%20", ""), (102, "x", "short"), (103, "x", "short"),
             (107, "u", long), (105, "v", long), (106, "w", long), (-3, "r", "\r\n\r\nWARC/1.1\r\n" * 40)]
    return [(*row, "other", 1) for row in rows]


def expected(rows):
    first = {}
    for page_id, _, html, *_ in rows:
        first[html] = min(page_id, first.get(html, page_id))
    for page_id, url, html, *_ in rows:
        payload = (html or "").encode()
        to = first[html] if len(payload) >= 100 and first[html] < page_id else None
        yield (page_id, url, "response" if to is None else "revisit", len(payload), hashlib.sha256(payload).hexdigest(),
               to, payload if to is None else None)


def test_archives_hold_every_page_once(spark):
    rows, folder = made_up_pages(), scratch_path(spark, "archives")
    manifest = warc.write_archives(spark.createDataFrame(rows, SCHEMA).repartition(3), folder)
    assert manifest.agg({"n_records": "sum"}).first()[0] == len(rows)
    found = [tuple(bytes(v) if isinstance(v, bytearray) else v for v in r) for r in warc.read_archives(spark, folder).collect()]
    assert sorted(found, key=lambda r: r[0]) == sorted(expected(rows), key=lambda r: r[0])


def test_each_record_is_a_frame_that_the_dictionary_opens(spark):
    folder = scratch_path(spark, "archives")
    rows = [r for r in made_up_pages() if 0 <= r[0] < 60]
    name = warc.write_archives(spark.createDataFrame(rows, SCHEMA).coalesce(1), folder).first().file
    system, base = warc.open_folder(folder)
    assert isinstance(system, pafs.LocalFileSystem)
    data = open(f"{base}/{name}", "rb").read()
    size = int.from_bytes(data[4:8], "little")
    assert data[:4] == b"\x5d\x2a\x4d\x18"
    opener = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(zstandard.decompress(data[8:8 + size])))
    rest, n = data[8 + size:], 0
    while rest:
        frame = opener.decompressobj()
        record = frame.decompress(rest)
        assert record.startswith(b"WARC/1.1\r\n") and record.endswith(b"\r\n\r\n")
        rest, n = frame.unused_data, n + 1
    assert n > 1


def test_odd_rows_and_empty_tables(spark):
    page = "<p>the same page</p>" * 9
    rows = [(None, "a", page, None, None), (5, "b", page, None, None), (5, "b", page, None, None), (6, "c", page, None, None)]
    folder = scratch_path(spark, "archives")
    warc.write_archives(spark.createDataFrame(rows, SCHEMA), folder)
    found = sorted((r.page_id or 0, r.record_type, r.refers_to) for r in warc.read_archives(spark, folder).collect())
    assert found == [(0, "response", None), (5, "response", None), (5, "response", None), (6, "revisit", 5)]
    folder = scratch_path(spark, "archives")
    assert warc.write_archives(spark.createDataFrame([], SCHEMA), folder).count() == 0
    assert warc.read_archives(spark, folder).count() == 0


def test_a_payload_on_most_pages_is_spread_over_tasks(spark):
    page = "<p>found everywhere</p>" * 9
    pages = spark.range(3000).selectExpr("id AS page_id", f"IF(id % 3 = 0, repeat(id, 100), '{page}') AS html", "'u' AS url")
    folder = scratch_path(spark, "archives")
    warc.write_archives(pages, folder)
    found = warc.read_archives(spark, folder, with_payload=False)
    assert found.groupBy("refers_to").count().orderBy("count").collect() == [(None, 1001), (1, 1999)]
