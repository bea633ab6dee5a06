"""Removal of passages that occurred before, by windows of doubling length.

Which windows of ``window`` words occur twice is found level by level. At half
the length only anchors are compared: of all half-length windows within a full
one, the one with the least hash, so that equal passages have equal anchors.
Only where an anchor is repeated are full windows formed and compared. Each
comparison counts first and joins afterwards, so a passage that a third of all
documents share is summed before it is shuffled, and its join can be split.

Texts that repeat an earlier text as a whole take part in no comparison.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.llm.words import WHITESPACE, Words, covered, per_row, split_words, text_blocks, window_hashes


def anchors(words: Words, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(starts, places, hashes)``: the first word of every full window, and the
    place and hash of its anchor."""
    half = window // 2
    starts, _ = window_hashes(words, window)
    at, hashes = window_hashes(words, half)
    dense = np.full(len(words.hashes) + window, np.iinfo(np.uint64).max, np.uint64)
    dense[at] = hashes
    # The upper bits order the windows, the lower ones hold their places.
    bits = np.uint64(24)
    least = (dense >> bits << bits) | (np.arange(len(dense), dtype=np.uint64) & np.uint64((1 << 24) - 1))
    span, wanted = 1, window - half + 1
    while span < wanted:
        step = min(span, wanted - span)
        least = np.minimum(least[:-step], least[step:])
        span += step
    places = (least[starts] & np.uint64((1 << 24) - 1)).astype(np.int64)
    places += (starts - places + (1 << 23)) >> 24 << 24   # places beyond 2^24 words
    return starts, places, dense[places]


def earlier_copies(documents: DataFrame) -> DataFrame:
    """``doc_id`` of texts that an earlier document holds as a whole."""
    keyed = documents.filter("doc_id is not null and text is not null").select(
        "doc_id", F.sha2("text", 256).alias("digest"))
    first = keyed.groupBy("digest").agg(F.min("doc_id").alias("first"), F.count("*").alias("n")).filter("n > 1")
    return keyed.join(first, "digest").filter("doc_id > first").select("doc_id").distinct()


def _rows_of(batch: pa.RecordBatch, block, rows: np.ndarray) -> pa.Array:
    return batch.column(0).take(pa.array(rows + block.first))


def remove_repeats(documents: DataFrame, window: int = 20) -> DataFrame:
    """Per document: ``doc_id``, ``n_words``, ``n_removed`` and ``kept_text``, the
    remaining words joined by single spaces.

    A word goes if it lies in a window of ``window`` words whose sequence also
    starts earlier: in a document with a smaller ``doc_id``, or further ahead in
    the same one. Windows are judged on the texts as given, not on what is left
    of them. Words are separated by white space. Null texts have none; rows
    without ``doc_id`` lose nothing; rows with the same ``doc_id`` and text don't
    count as copies of each other. Other columns are ignored.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    copies = earlier_copies(texts).select(F.col("doc_id").alias("copy_id"))
    # Every stage reads the texts through a left join on doc_id alone, so that
    # Spark shuffles them once and reuses the exchange; a filter on the joined
    # rows would make another join of it.
    fresh = texts.join(copies, F.col("doc_id") == F.col("copy_id"), "left")

    def level_one(batches):
        for batch in batches:
            batch = batch.filter(pc.is_null(batch.column(2)))
            for block in text_blocks(batch.column(1)):
                words = split_words(block, WHITESPACE)
                places = np.unique(anchors(words, window)[1])
                dense = dict(zip(("at", "hashes"), window_hashes(words, window // 2)))
                hashes = dense["hashes"][np.searchsorted(dense["at"], places)]
                row = np.searchsorted(words.offsets, places, "right") - 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array(hashes.view(np.int64)), _rows_of(batch, block, row),
                     pa.array((places - words.offsets[row]).astype(np.int32))], ["hash", "doc_id", "place"])

    marked = (fresh.select("doc_id", "text", "copy_id").mapInArrow(level_one, "hash long, doc_id long, place int")
              .filter("doc_id is not null"))
    repeated = marked.groupBy("hash").agg(F.count("*").alias("n")).filter("n > 1").select("hash")
    candidates = (marked.join(repeated, "hash", "left_semi").groupBy("doc_id")
                  .agg(F.collect_list("place").alias("places")).withColumnRenamed("doc_id", "found_id"))

    def level_two(batches):
        for batch in batches:
            batch = batch.filter(pc.is_valid(batch.column(2)))
            lists = batch.column(2)
            ends, flat = lists.offsets.to_numpy(), lists.values.to_numpy()
            for block in text_blocks(batch.column(1)):
                words = split_words(block, WHITESPACE)
                starts, places, _ = anchors(words, window)
                some = ends[block.first:block.first + block.rows + 1]
                wanted = np.zeros(len(words.hashes) + 1, bool)
                wanted[flat[some[0]:some[-1]] + np.repeat(words.offsets[:-1], np.diff(some))] = True
                use = wanted[places]
                starts, hashes = starts[use], window_hashes(words, window)[1][use]
                row = np.searchsorted(words.offsets, starts, "right") - 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array(hashes.view(np.int64)), _rows_of(batch, block, row),
                     pa.array((starts - words.offsets[row]).astype(np.int32))], ["hash", "doc_id", "start"])

    full = (texts.join(candidates, F.col("doc_id") == F.col("found_id"), "left")
            .select("doc_id", "text", "places").mapInArrow(level_two, "hash long, doc_id long, start int"))
    first = (full.groupBy("hash").agg(F.min(F.struct("doc_id", "start")).alias("first"), F.count("*").alias("n"))
             .filter("n > 1").select("hash", "first"))
    later = (full.join(first, "hash").filter(F.struct("doc_id", "start") > F.col("first"))
             .groupBy("doc_id").agg(F.collect_set("start").alias("starts")).withColumnRenamed("doc_id", "later_id"))
    marks = later.join(copies, F.col("later_id") == F.col("copy_id"), "full").select(
        F.coalesce("later_id", "copy_id").alias("mark_id"), "starts", F.col("copy_id").isNotNull().alias("is_copy"))

    def remove(batches):
        for batch in batches:
            is_copy = batch.column(3).fill_null(False).to_numpy(zero_copy_only=False)
            lists = pa.array([x or [] for x in batch.column(2).to_pylist()], pa.list_(pa.int32()))
            ends, flat = lists.offsets.to_numpy(), lists.values.to_numpy()
            for block in text_blocks(batch.column(1)):
                words = split_words(block, WHITESPACE)
                n = np.diff(words.offsets)
                some = ends[block.first:block.first + block.rows + 1]
                gone = covered(flat[some[0]:some[-1]] + np.repeat(words.offsets[:-1], np.diff(some)), window, len(words.hashes))
                whole = is_copy[block.first:block.first + block.rows] & (n >= window)
                gone |= np.repeat(whole, n)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(block.first, block.rows), pa.array(n), pa.array(per_row(gone, words.offsets)),
                     joined(block.data, words, ~gone)], ["doc_id", "n_words", "n_removed", "kept_text"])

    return (texts.join(marks, F.col("doc_id") == F.col("mark_id"), "left").select("doc_id", "text", "starts", "is_copy")
            .mapInArrow(remove, "doc_id long, n_words long, n_removed long, kept_text string"))


def joined(data: np.ndarray, words: Words, keep: np.ndarray) -> pa.Array:
    """Each text's kept words with single spaces between them."""
    row = words.owner()[keep]
    starts, sizes = words.starts[keep], words.ends[keep] - words.starts[keep]
    inner = np.concatenate([[0], (row[1:] == row[:-1])]).astype(np.int64) if len(row) else sizes   # a space ahead
    ends = np.cumsum(sizes + inner)
    out = np.full(int(ends[-1]) if len(ends) else 0, 32, np.uint8)
    before = np.cumsum(sizes) - sizes
    step = np.arange(int(sizes.sum()))
    out[np.repeat(ends - sizes - before, sizes) + step] = data[np.repeat(starts - before, sizes) + step]
    bounds = np.concatenate([[0], ends])[np.searchsorted(row, np.arange(len(words.offsets)))].astype(np.int32)
    return pa.StringArray.from_buffers(len(bounds) - 1, pa.py_buffer(bounds), pa.py_buffer(out))
