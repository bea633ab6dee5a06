"""Web archives (WARC 1.1) compressed record by record with a dictionary per file.

Each file begins with a skippable Zstandard frame that holds a dictionary, built
from the file's first records. Every record follows as a frame of its own, so
that any of them can be read alone, given its offset and the dictionary, and pages
of a few kilobytes still compress well. A page whose payload another page has
already is archived as a revisit, without the payload.

Tasks write under names of their own and report them; only reported files count,
so a task that is repeated on another executor leaves no double records.
"""

from __future__ import annotations

import hashlib
import io
import re
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.llm.components import stored
from ledgerspark.llm.sequence_files import open_folder
from ledgerspark.llm.skew import join_groups

DICTIONARY_MAGIC = (0x184D2A5D).to_bytes(4, "little")
DICTIONARY_BYTES, SAMPLE_BYTES = 1 << 16, 1 << 22
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
MANIFEST = "file string, n_records long"
RECORDS = ("page_id long, url string, record_type string, payload_bytes long, payload_digest string, "
           "refers_to long, payload binary")


def page_uri(page_id: int | None) -> str:
    return f"<urn:uuid:{uuid.uuid4()}>" if page_id is None else f"<urn:page:{page_id}>"


def page_of(uri: str | None) -> int | None:
    found = re.fullmatch(r"<urn:page:(-?\d+)>", uri or "")
    return int(found[1]) if found else None


def page_record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """The page as a response, or as a revisit of the page ``refers_to``."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + payload if refers_to is None else http
    fields = {"WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": page_uri(page_id),
              "WARC-Date": date, "WARC-Payload-Digest": f"sha256:{digest}"}
    if url is not None:
        fields["WARC-Target-URI"] = re.sub(r"[\x00-\x20%\x7f]", lambda m: f"%{ord(m[0]):02X}", url)
    if refers_to is not None:
        fields |= {"WARC-Profile": REVISIT_PROFILE, "WARC-Refers-To": page_uri(refers_to)}
    fields |= {"Content-Type": "application/http; msgtype=response", "Content-Length": str(len(block))}
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


class ArchiveWriter:
    """Holds the first ``SAMPLE_BYTES`` of records back to build the dictionary."""

    def __init__(self, stream):
        self.stream, self.compressor, self.waiting, self.size, self.n_records = stream, None, [], 0, 0

    def add(self, record: bytes) -> None:
        self.n_records += 1
        if self.compressor is not None:
            self.stream.write(self.compressor.compress(record))
            return
        self.waiting.append(record)
        self.size += len(record)
        if self.size >= SAMPLE_BYTES:
            self._begin()

    def _begin(self) -> None:
        try:
            dictionary = zstandard.train_dictionary(DICTIONARY_BYTES, self.waiting, k=1024, d=8)
        except zstandard.ZstdError:   # too few records to learn from: the file has no dictionary
            self.compressor = zstandard.ZstdCompressor()
        else:
            packed = zstandard.compress(dictionary.as_bytes())
            self.stream.write(DICTIONARY_MAGIC + len(packed).to_bytes(4, "little") + packed)
            self.compressor = zstandard.ZstdCompressor(dict_data=dictionary)
        for record in self.waiting:
            self.stream.write(self.compressor.compress(record))
        self.waiting = []

    def close(self) -> None:
        if self.compressor is None:
            self._begin()
        self.stream.close()


def read_records(stream) -> Iterator[tuple[dict[str, str], bytes]]:
    """``(fields, block)`` of every record of a file, one in memory at a time."""
    head = stream.read(8)
    if head[:4] == DICTIONARY_MAGIC:
        dictionary = zstandard.ZstdCompressionDict(zstandard.decompress(stream.read(int.from_bytes(head[4:], "little"))))
        decompressor = zstandard.ZstdDecompressor(dict_data=dictionary)
    else:
        decompressor = zstandard.ZstdDecompressor()
        stream.seek(0)
    with io.BufferedReader(decompressor.stream_reader(stream, read_across_frames=True), 1 << 20) as plain:
        while plain.readline():
            fields = {}
            while line := plain.readline().decode().rstrip("\r\n"):
                name, _, value = line.partition(":")
                fields[name] = value.strip()
            yield fields, plain.read(int(fields["Content-Length"]))
            plain.read(4)


def repeated_payloads(pages: DataFrame, least_bytes: int) -> DataFrame:
    """``page_id``, ``digest`` and ``refers_to`` of each page whose payload a page with a
    smaller ``page_id`` has too."""
    keyed = pages.filter((F.octet_length("html") >= least_bytes) & F.col("page_id").isNotNull()).select("page_id", "digest")
    first = stored(keyed.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n"))
                   .filter("n > 1"), "payloads")
    return (join_groups(keyed, first, "digest", F.col("page_id")).filter("page_id > refers_to")
            .select("page_id", "digest", "refers_to").distinct())


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 100) -> DataFrame:
    """Write a record for every row of ``pages`` (``page_id``, ``url``, ``html``); returns the
    manifest, one row per file: ``file``, ``n_records``.

    Of pages with equal payloads of at least ``least_bytes`` bytes, that with the
    smallest ``page_id`` is a response and the others revisit it; all other pages are
    responses. ``folder`` must be one that all executors share. The manifest is
    stored there too, under ``manifest``, and names the files that count. A null
    ``html`` is an empty payload; a page without ``page_id`` is always a response;
    without ``url`` its record has no address; repeated rows are each written; other
    columns are ignored.
    """
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def run(batches):
        writer = None
        for batch in batches:
            if writer is None and len(batch):
                system, base = open_folder(folder)
                system.create_dir(base)
                name = f"pages-{uuid.uuid4().hex}.warc.zst"
                writer = ArchiveWriter(system.open_output_stream(f"{base}/{name}", compression=None))
            for page_id, url, html, digest, refers_to in zip(*batch.columns):
                payload = html.as_buffer().to_pybytes()
                writer.add(page_record(page_id.as_py(), url.as_py(), payload, digest.as_py(), refers_to.as_py(), date))
        if writer is not None:
            writer.close()
            yield pa.RecordBatch.from_pydict({"file": [name], "n_records": [writer.n_records]})

    plain = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"),
                         F.coalesce(F.col("html").cast("string"), F.lit("")).alias("html"))
    hashed = plain.withColumn("digest", F.sha2("html", 256))
    # The same join at every size: broadcast would need a bound on the repeated pages.
    rows = hashed.join(repeated_payloads(hashed, least_bytes).hint("merge"), ["page_id", "digest"], "left")
    rows.select("page_id", "url", "html", "digest", "refers_to").mapInArrow(run, MANIFEST).write.parquet(f"{folder}/manifest")
    return pages.sparkSession.read.schema(MANIFEST).parquet(f"{folder}/manifest")


def read_archives(spark: SparkSession, folder: str, with_payload: bool = True) -> DataFrame:
    """Every record of a folder's files: ``page_id``, ``url``, ``record_type``, ``payload_bytes``,
    ``payload_digest``, ``refers_to`` and ``payload``.

    Size and digest of a response are taken from its payload; those of a revisit are
    the ones it states for the full payload, which it doesn't hold. ``payload`` is null
    for revisits, and for all records unless ``with_payload``.
    """
    def row(fields: dict[str, str], block: bytes) -> tuple:
        http, payload = block.split(b"\r\n\r\n", 1)
        if is_response := fields["WARC-Type"] == "response":
            size, digest = len(payload), hashlib.sha256(payload).hexdigest()
        else:
            size = int(re.search(rb"Content-Length: (\d+)", http)[1])
            digest = fields["WARC-Payload-Digest"].removeprefix("sha256:")
        url = fields.get("WARC-Target-URI")
        return (page_of(fields["WARC-Record-ID"]), url and re.sub("%([0-9A-F]{2})", lambda m: chr(int(m[1], 16)), url),
                fields["WARC-Type"], size, digest, page_of(fields.get("WARC-Refers-To")),
                payload if is_response and with_payload else None)

    def run(batches):
        for batch in batches:
            for name in batch.column(0).to_pylist():
                system, base = open_folder(folder)
                rows, size = [], 0
                with system.open_input_file(f"{base}/{name}") as stream:
                    for fields, block in read_records(stream):
                        rows.append(row(fields, block))
                        size += len(block) if with_payload else 500
                        if size > 1 << 22:
                            yield as_batch(rows)
                            rows, size = [], 0
                yield as_batch(rows)

    return spark.read.schema(MANIFEST).parquet(f"{folder}/manifest").select("file").repartition("file").mapInArrow(run, RECORDS)


def as_batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.binary()]
    columns = zip(*rows) if rows else [[]] * len(kinds)
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                      [field.split()[0] for field in RECORDS.split(", ")])
