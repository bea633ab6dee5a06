"""Quality rules: importance of each document to a trusted target corpus.

Two multinomials over hashed word n-grams, one of the trusted documents and one
of the whole raw corpus, give each document a log-likelihood ratio per n-gram.
A document is kept if that mean reaches a fixed threshold, so the same document
gets the same verdict in every run. Plain rules on length and repetition come
first.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.llm.skew import select_rows
from ledgerspark.llm.words import (NEWLINE, WHITESPACE, Block, byte_set, covered, ngram_buckets, per_row,
                                   repeated_in_row, split_words, text_blocks, window_hashes)

BUCKET_BITS = 16
_SYMBOLS = byte_set(*((ord(c), ord(c)) for c in "#*$%&|<>"))
STATS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
REPEAT_WINDOW = 8


def text_stats(block: Block) -> np.ndarray:
    """``STATS`` of each text, one row per text."""
    words = split_words(block, WHITESPACE)
    lead = (block.data & 0xC0) != 0x80   # one byte of each character
    inside = ~WHITESPACE[block.data]
    lines = split_words(block, NEWLINE)
    word_bytes = np.concatenate([[0], np.cumsum(inside)])
    _, again = repeated_in_row(lines.hashes, lines.owner())
    again &= word_bytes[lines.ends] > word_bytes[lines.starts]
    starts, hashes = window_hashes(words, REPEAT_WINDOW)
    twice, _ = repeated_in_row(hashes, words.owner()[starts])
    return np.column_stack([
        np.diff(words.offsets), per_row(lead & inside, block.offsets), per_row(_SYMBOLS[block.data], block.offsets),
        per_row(again, lines.offsets), per_row(covered(starts[twice], REPEAT_WINDOW, len(words.hashes)), words.offsets)])


def ngram_counts(documents: DataFrame) -> np.ndarray:
    """How often each bucket occurs in all texts; summed by Spark from one row
    per bucket and task."""
    def run(batches):
        counts = np.zeros(1 << BUCKET_BITS, np.int64)
        for batch in batches:
            for block in text_blocks(batch.column(0)):
                counts += np.bincount(ngram_buckets(block, BUCKET_BITS)[0], minlength=len(counts))
        seen = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(seen.astype(np.int32)), pa.array(counts[seen])], ["bucket", "n"])

    total = np.zeros(1 << BUCKET_BITS)
    rows = (documents.select(F.col("text").cast("string")).mapInArrow(run, "bucket int, n long")
            .groupBy("bucket").agg(F.sum("n").alias("n")).toPandas())
    total[rows["bucket"].to_numpy(int)] = rows["n"].to_numpy(float)
    return total


def log_ratios(target: np.ndarray, raw: np.ndarray, prior: float = 200.0) -> np.ndarray:
    """Log ratio of target to raw probability per bucket; the target's counts
    are smoothed towards the raw corpus by ``prior`` pseudo-counts a bucket."""
    share = (raw + 0.5) / (raw.sum() + 0.5 * len(raw))
    weight = prior * len(raw) / 64
    return np.log((target + weight * share) / (target.sum() + weight)) - np.log(share)


def assess(documents: DataFrame, trusted: DataFrame, threshold: float = -0.05, min_words: int = 20,
           max_repeated_percent: int = 30) -> DataFrame:
    """One row per document: the five ``STATS``, ``base_failed``,
    ``log_ratio`` (mean per n-gram) and ``kept``.

    ``trusted`` holds the ``doc_id`` of target documents, all of which are
    counted; the raw counts cover every text. Null and
    empty texts have no words and fail the base rules. Without any trusted
    document all ratios are 0. Repeated rows are kept; other columns are ignored.
    """
    target = ngram_counts(select_rows(documents.select("doc_id", "text"), trusted, "doc_id"))
    ratios = log_ratios(target, ngram_counts(documents)) if target.any() else np.zeros(1 << BUCKET_BITS)

    def run(batches):
        for batch in batches:
            stats, means = [np.zeros((0, len(STATS)), np.int64)], [np.zeros(0)]
            for block in text_blocks(batch.column(1)):
                stats.append(text_stats(block))
                buckets, rows = ngram_buckets(block, BUCKET_BITS)
                n = np.bincount(rows, minlength=block.rows)
                means.append(np.bincount(rows, ratios[buckets], block.rows) / np.maximum(n, 1))
            table, mean = np.concatenate(stats), np.concatenate(means)
            failed = (table[:, 0] < min_words) | (100 * table[:, 4] > max_repeated_percent * table[:, 0])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(np.ascontiguousarray(c)) for c in table.T), pa.array(failed), pa.array(mean),
                 pa.array(~failed & (mean >= threshold))],
                ["doc_id", *STATS, "base_failed", "log_ratio", "kept"])

    schema = f"doc_id long, {', '.join(f'{s} long' for s in STATS)}, base_failed boolean, log_ratio double, kept boolean"
    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, schema)
