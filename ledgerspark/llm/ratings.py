"""Quality classifier: ordinal regression on graded ratings.

A document's hashed words and word beginnings share one weight vector, whose sum is
its place on a scale from worst to best. Ordered thresholds on that scale turn
it into the probability of every grade (the cumulative-link model
``P(grade <= k) = sigmoid(threshold_k - place)``), and so into an expected
grade and the probability of at least a wanted grade.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.llm.sampling import bounded_per_label
from ledgerspark.llm.words import (PUNCTUATION, WHITESPACE, Block, prefix_hashes, repeated_in_row, split_words,
                                   text_blocks)

BITS = 18
BEGINNINGS = (4, 6)   # bytes
REPEAT_STEPS = 16   # buckets for the share of words that occurred before in the text
SCHEMA = "doc_id long, expected_grade double, tail_probability double, is_selected boolean"


@dataclass
class Ratings:
    grades: list[int]
    weights: np.ndarray      # by bucket, then by share of repeated words
    thresholds: np.ndarray   # one less than there are grades, ascending


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def text_features(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(rows, buckets, values)``: words, their beginnings and runs of marks each
    count one part in the square root of the text's number of words; one more
    bucket tells how repetitive the text is."""
    words = split_words(block, PUNCTUATION, fold_case=True)
    marks = split_words(block, ~PUNCTUATION | WHITESPACE)
    owner = words.owner()
    hashes = [words.hashes, *(prefix_hashes(block, words, n) for n in BEGINNINGS), marks.hashes]
    rows = np.concatenate([owner] * (1 + len(BEGINNINGS)) + [marks.owner()])
    n = np.maximum(np.diff(words.offsets), 1)
    _, later = repeated_in_row(words.hashes, owner)
    step = (np.bincount(owner[later], minlength=block.rows) / n * (REPEAT_STEPS - 1)).astype(np.int64)
    every = np.arange(block.rows)
    return (np.concatenate([rows, every]),
            np.concatenate([(np.concatenate(hashes) >> np.uint64(64 - BITS)).astype(np.int64), step + (1 << BITS)]),
            np.concatenate([1 / np.sqrt(n[rows]), np.ones(block.rows)]))


def fit(texts: list[str], grades: list[int], steps: int = 150, rate: float = 0.2, decay: float = 1e-3,
        least_texts: int = 8) -> Ratings:
    """Maximum likelihood by Adam over all given texts; every grade counts alike.
    Buckets that fewer than ``least_texts`` texts use get no weight."""
    known = sorted(set(grades))
    size, parts = (1 << BITS) + REPEAT_STEPS, []
    for block in text_blocks(pa.array(texts, pa.string())):
        rows, buckets, values = text_features(block)
        cells, back = np.unique(rows * size + buckets, return_inverse=True)
        parts.append(((cells // size + block.first).astype(np.int32), (cells % size).astype(np.int32),
                      np.bincount(back, values).astype(np.float32)))
    rows, buckets, values = (np.concatenate(x) for x in zip(*parts))
    common = (np.bincount(buckets, minlength=size) >= min(least_texts, len(texts) / 10))[buckets]
    values, rows, buckets = values[common], rows[common], buckets[common]
    y = np.searchsorted(known, grades)
    balance = len(y) / len(known) / np.bincount(y)[y]
    # Parameters: weights, the first threshold, and the logarithm of each further step.
    at = np.zeros(size + len(known) - 1)
    at[size] = -1.0
    first, second = np.zeros_like(at), np.zeros_like(at)
    for t in range(1, steps + 1):
        gaps = np.exp(at[size + 1:])
        thresholds = np.concatenate([at[size:size + 1], at[size] + np.cumsum(gaps)])
        place = np.bincount(rows, at[buckets] * values, len(y))
        edges = np.concatenate([np.full((len(y), 1), 0.0), sigmoid(thresholds[None] - place[:, None]), np.ones((len(y), 1))], 1)
        each = np.arange(len(y))
        low, high = edges[each, y], edges[each, y + 1]
        slope_low, slope_high = low * (1 - low), high * (1 - high)
        chance = np.maximum(high - low, 1e-9)
        by_place = balance * (slope_high - slope_low) / chance / len(y)
        by_threshold = np.zeros(len(known) + 1)
        np.add.at(by_threshold, y + 1, -balance * slope_high / chance / len(y))
        np.add.at(by_threshold, y, balance * slope_low / chance / len(y))
        by_threshold = by_threshold[1:-1]
        slope = np.concatenate([np.bincount(buckets, by_place[rows] * values, size) + decay * at[:size],
                                [by_threshold.sum()], [by_threshold[i + 1:].sum() * gaps[i] for i in range(len(gaps))]])
        first += 0.1 * (slope - first)
        second += 0.01 * (slope * slope - second)
        at -= rate * (first / (1 - 0.9 ** t)) / (np.sqrt(second / (1 - 0.99 ** t)) + 1e-8)
    gaps = np.exp(at[size + 1:])
    return Ratings(known, at[:size].copy(), np.concatenate([at[size:size + 1], at[size] + np.cumsum(gaps)]))


def learn(documents: DataFrame, rated: DataFrame, per_grade: int = 2000, max_chars: int = 20_000) -> Ratings | None:
    """Fit on documents rated in ``rated`` (``doc_id``, ``grade``).

    At most ``per_grade`` documents of each grade, each of at most
    ``max_chars`` characters, reach Spark's driver. Ratings without a grade or
    a document are ignored; None if fewer than two grades are left.
    """
    usable = rated.select("doc_id", "grade").filter("doc_id is not null and grade is not null").dropDuplicates(["doc_id"])
    chosen = bounded_per_label(usable, "grade", "doc_id", per_grade)
    rows = (documents.select("doc_id", "text").filter(F.length("text").between(1, max_chars))
            .join(F.broadcast(chosen), "doc_id").collect())
    rows = sorted((r.doc_id, r.grade, r.text) for r in rows)
    return fit([r[2] for r in rows], [r[1] for r in rows]) if len({r[1] for r in rows}) > 1 else None


def rate_block(model: Ratings, block: Block) -> np.ndarray:
    """Probability of each grade or a better one, but the lowest; one row per text."""
    rows, buckets, values = text_features(block)
    place = np.bincount(rows, model.weights[buckets] * values, block.rows)
    return 1 - sigmoid(model.thresholds[None] - place[:, None])


def rate(documents: DataFrame, model: Ratings | None, least_grade: int | None = None,
         least_probability: float = 0.5) -> DataFrame:
    """``expected_grade``, ``tail_probability`` (of ``least_grade`` or better; the
    best grade if None) and ``is_selected`` for every document.

    Whole texts count; a null or empty text has no words and is rated by the
    thresholds alone, but never selected. Without a model everything is
    selected with null ratings. Repeated rows are kept; other columns ignored.
    """
    def run(batches):
        for batch in batches:
            texts = batch.column(1)
            if model is None:
                empty = pa.nulls(len(texts), pa.float64())
                yield pa.RecordBatch.from_arrays([batch.column(0), empty, empty, pa.array([True] * len(texts), pa.bool_())],
                                                 ["doc_id", "expected_grade", "tail_probability", "is_selected"])
                continue
            wanted = model.grades[-1] if least_grade is None else least_grade
            tail = min(max(int(np.searchsorted(model.grades, wanted)), 1), len(model.grades) - 1) - 1
            expected, above, filled = [np.zeros(0)], [np.zeros(0)], [np.zeros(0, bool)]
            for block in text_blocks(texts):
                chance = rate_block(model, block)
                expected.append(model.grades[0] + chance @ np.diff(model.grades))
                above.append(chance[:, tail])
                filled.append(np.diff(block.offsets) > 0)
            above = np.concatenate(above)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.concatenate(expected)), pa.array(above),
                 pa.array(np.concatenate(filled) & (above >= least_probability))],
                ["doc_id", "expected_grade", "tail_probability", "is_selected"])

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, SCHEMA)


def keep_selected(documents: DataFrame, model: Ratings | None, least_probability: float = 0.5) -> DataFrame:
    """The documents that :func:`rate` selects, with all their columns and in one
    pass over them."""
    if model is None:
        return documents
    at = documents.columns.index("text")

    def run(batches):
        for batch in batches:
            chosen = [np.zeros(0, bool)]
            for block in text_blocks(batch.column(at)):
                chosen.append((rate_block(model, block)[:, -1] >= least_probability) & (np.diff(block.offsets) > 0))
            yield batch.filter(pa.array(np.concatenate(chosen)))

    return documents.mapInArrow(run, documents.schema)
