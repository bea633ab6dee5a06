"""Token ids in Arrow files with rows of equal length.

Documents are written one after the other, each closed by an end id, and cut
into rows of a fixed number of ids. Every file is an Arrow IPC file whose
batches hold fixed-size lists, so any row of a memory-mapped file is a numpy
view at a known place, with nothing parsed or copied. Columns:

* ``ids``: the row's token ids, in 16 bits where the vocabulary allows it;
* ``mask``: true for ids, false for the padding behind a file's last one;
* ``doc_ids``, ``doc_ends``: the documents that end in the row and where.

Tasks write under names of their own and report them; only reported files
count, so a task that is repeated on another executor leaves no double rows.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs as pafs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerspark.llm.tokens import encoded_rows, encoder

BATCH_ROWS = 256
MANIFEST = "part int, file string, n_documents long, n_tokens long"


def open_folder(path: str) -> tuple[pafs.FileSystem, str]:
    """The file system and plain path of a folder given as a path or a URI."""
    return pafs.FileSystem.from_uri(path if ":/" in path else f"file://{path}")


class RowWriter:
    """Cuts a stream of documents into rows and writes them in batches."""

    def __init__(self, stream, length: int, dtype: np.dtype):
        self.length, self.dtype = length, np.dtype(dtype)
        kind = pa.uint16() if self.dtype == np.uint16 else pa.uint32()
        self.schema = pa.schema([("ids", pa.list_(kind, length)), ("mask", pa.list_(pa.bool_(), length)),
                                 ("doc_ids", pa.list_(pa.int64())), ("doc_ends", pa.list_(pa.int32()))])
        self.writer = pa.ipc.new_file(stream, self.schema)
        self.ids, self.keys, self.ends = np.zeros(0, self.dtype), [], np.zeros(0, np.int64)
        self.n_documents = self.n_tokens = 0

    def add(self, doc_ids: list[int | None], ids: np.ndarray, ends: np.ndarray) -> None:
        """Append documents whose ids close before each of ``ends``."""
        self.keys += doc_ids
        self.ends = np.concatenate([self.ends, ends + len(self.ids)])
        self.ids = np.concatenate([self.ids, ids])
        self.n_documents += len(doc_ids)
        self.n_tokens += len(ids)
        size = self.length * BATCH_ROWS
        self._write(len(self.ids) // size * size)

    def _write(self, n: int) -> None:
        """Write the first ``n`` ids; they fill whole rows but for padding."""
        closed = int(np.searchsorted(self.ends, n, "right"))
        rows = -(-n // self.length)
        for row in range(0, rows, BATCH_ROWS):
            some = min(BATCH_ROWS, rows - row)
            first, last = row * self.length, min((row + some) * self.length, n)
            ids = np.zeros(some * self.length, self.dtype)
            ids[:last - first] = self.ids[first:last]
            ends = self.ends[:closed] - 1
            bounds = np.searchsorted(ends, (row + np.arange(some + 1)) * self.length).astype(np.int32)
            inside = ends[bounds[0]:bounds[-1]]
            cuts = pa.array(bounds - bounds[0])
            self.writer.write_batch(pa.record_batch([
                pa.FixedSizeListArray.from_arrays(pa.array(ids), self.length),
                pa.FixedSizeListArray.from_arrays(pa.array(np.arange(len(ids)) < last - first), self.length),
                pa.ListArray.from_arrays(cuts, pa.array(self.keys[bounds[0]:bounds[-1]], pa.int64())),
                pa.ListArray.from_arrays(cuts, pa.array((inside % self.length).astype(np.int32)))], schema=self.schema))
        self.ids, self.keys, self.ends = self.ids[n:], self.keys[closed:], self.ends[closed:] - n

    def close(self) -> None:
        self._write(len(self.ids))
        self.writer.close()


class SequenceFile:
    """Random access to the rows of one file; ids are views of the mapped file."""

    def __init__(self, path: str):
        system, name = open_folder(path)
        local = isinstance(system, pafs.LocalFileSystem)
        self.source = pa.memory_map(name) if local else system.open_input_file(name)
        self.file = pa.ipc.open_file(self.source)

    def batches(self) -> Iterator[pa.RecordBatch]:
        return (self.file.get_batch(i) for i in range(self.file.num_record_batches))

    def __getitem__(self, row: int) -> tuple[np.ndarray, np.ndarray]:
        """``(ids, mask)`` of a row."""
        batch, length = self.file.get_batch(row // BATCH_ROWS), self.file.schema.field("ids").type.list_size
        at = row % BATCH_ROWS * length
        ids = batch.column(0).values.to_numpy()[at:at + length]
        return ids, batch.column(1).values.slice(at, length).to_numpy(zero_copy_only=False)


def write_sequences(documents: DataFrame, folder: str, tokenizer: str, length: int = 2048, end_id: int = 1) -> DataFrame:
    """Write all documents in ascending ``doc_id`` order; returns the manifest,
    one row per file: ``part`` (the files' order), ``file``, ``n_documents``, ``n_tokens``.

    ``folder`` must be one that all executors share. The manifest is stored
    there too, under ``manifest``, and names the files that count. A null or
    empty text is ``end_id`` alone; null ids come first; repeated rows are each
    written; other columns are ignored.
    """
    def run(batches):
        part, system, base, writer = TaskContext.get().partitionId(), None, None, None
        for batch in batches:
            for row, ids, offsets in encoded_rows(batch.column(1), tokenizer, end_id):
                if writer is None:
                    system, base = open_folder(folder)
                    system.create_dir(base)
                    name = f"part-{part:06d}-{uuid.uuid4().hex}.arrow"
                    stream = system.open_output_stream(f"{base}/{name}")
                    writer = RowWriter(stream, length, encoder(tokenizer).dtype)
                writer.add(batch.column(0).slice(row, len(offsets) - 1).to_pylist(), ids, offsets[1:])
        if writer is not None:
            writer.close()
            stream.close()
            yield pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int32()), "file": [name],
                                              "n_documents": [writer.n_documents], "n_tokens": [writer.n_tokens]})

    ordered = (documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id"))
    ordered.mapInArrow(run, MANIFEST).write.parquet(f"{folder}/manifest")
    return documents.sparkSession.read.parquet(f"{folder}/manifest")


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """What the files of a folder hold, one row per document: ``doc_id``, ``start``
    (ids of all documents before it), ``n_tokens`` and ``ids_crc32`` of its ids as
    little-endian unsigned 32-bit numbers."""
    files = spark.read.parquet(f"{folder}/manifest")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)   # one row per file
    placed = files.select("file", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("start"))
    return (placed.repartition("file")
            .mapInArrow(lambda batches: document_rows(batches, folder),
                        "doc_id long, start long, n_tokens long, ids_crc32 long"))


def document_rows(batches, folder: str):
    """Rows of :func:`read_documents` for batches of files and their first id's place."""
    for batch in batches:
        for name, start in zip(*(c.to_pylist() for c in batch.columns)):
            n, crc = 0, 0
            for rows in SequenceFile(f"{folder}/{name}").batches():
                ids = rows.column(0).values.to_numpy()
                length = rows.schema.field("ids").type.list_size
                ends = rows.column(3)
                at = ends.flatten().to_numpy() + 1 + length * np.repeat(np.arange(len(rows)), np.diff(ends.offsets.to_numpy()))
                keys, starts, sizes, sums, first = rows.column(2).flatten(), [], [], [], 0
                for last in at.tolist():
                    n += last - first
                    starts.append(start)
                    sizes.append(n)
                    sums.append(zlib.crc32(ids[first:last].astype("<u4"), crc))
                    start, first, n, crc = start + n, last, 0, 0
                if rows.column(1).values[-1].as_py():   # the next document goes on in the next batch
                    n, crc = n + len(ids) - first, zlib.crc32(ids[first:].astype("<u4"), crc)
                yield pa.RecordBatch.from_arrays([keys, pa.array(starts, pa.int64()), pa.array(sizes, pa.int64()),
                                                  pa.array(sums, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])
