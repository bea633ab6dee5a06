"""Stretches of text that repeat themselves with a fixed period.

Factors of one, two, four and more consecutive words get numbers, the same for
equal factors; those of one length follow from pairs of numbers of half that
length. Where a factor occurs again at a distance of at most its own length, both
occurrences lie within twice that length, and such successors form arithmetic
progressions: each proposes its distance as a period. For a stretch of period
``q``, factors of at least ``q`` words recur nowhere closer than ``q`` apart, so
their progression extends over all of it. The same stretch is found at several
lengths and counted once.

A factor that occurs only once can't be part of a longer one that recurs, so
ordinary text drops out after a few lengths.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.llm.repeats import joined
from ledgerspark.llm.words import WHITESPACE, Words, covered, mix, split_words, text_blocks

RUNS = "array<struct<start:long, length:long, period:long>>"


def numbered(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(order, numbers)``: the stable order of ``keys``, and for each key in
    that order a number shared by equal keys."""
    order = np.argsort(keys, kind="stable")
    opens = np.ones(len(keys), np.int64)
    opens[1:] = keys[order[1:]] != keys[order[:-1]]
    return order, np.cumsum(opens)


def find_runs(words: Words, least_words: int, least_periods: int) -> np.ndarray:
    """Rows of first word, length and smallest period, by first word, of every run.

    Places count from the block's first word. No run crosses the end of a text,
    since equal words of different texts have different numbers.
    """
    n, longest = len(words.hashes), int(np.diff(words.offsets).max(initial=0))
    keys, places = words.hashes ^ mix(words.owner().astype(np.uint64) + np.uint64(1)), np.arange(n)
    found, size = [np.zeros((0, 3), np.int64)], 1
    while len(places) and size < 2 * (longest // least_periods):
        order, number = numbered(keys)
        again = np.zeros(len(keys), bool)   # in that order, has a successor
        again[:-1] = number[1:] == number[:-1]
        distance = np.zeros(len(keys), np.int64)
        follows = np.flatnonzero(again)
        distance[order[follows]] = places[order[follows + 1]] - places[order[follows]]
        near = np.flatnonzero((distance > 0) & (distance <= size))
        at, period = places[near], distance[near]
        first = np.ones(len(at), bool)
        first[1:] = (at[1:] != at[:-1] + 1) | (period[1:] != period[:-1])
        heads = np.flatnonzero(first)
        tails = np.append(heads[1:], len(at))[:len(heads)] - 1
        length = at[tails] - at[heads] + size + period[heads]
        enough = length >= np.maximum(least_words, least_periods * period[heads])
        found.append(np.column_stack([at[heads], length, period[heads]])[enough])
        # Factors of twice the length, where both halves recur.
        recurs = again.copy()
        recurs[1:] |= again[:-1]
        numbers = np.zeros(n + size, np.int64)
        numbers[places[order[recurs]]] = number[recurs]
        places = np.sort(places[order[recurs]])
        places = places[numbers[places + size] > 0]
        keys = numbers[places] * (int(number[-1]) + 1) + numbers[places + size]
        size *= 2
    return np.unique(np.concatenate(found), axis=0)


def collapse_runs(documents: DataFrame, least_words: int = 24, least_periods: int = 3) -> DataFrame:
    """Per document: ``doc_id``, ``runs`` and ``collapsed_text``.

    A run is a stretch of words that repeats with a fixed period, has at least
    ``least_words`` words and ``least_periods`` periods (three or more), and can't be
    extended.
    ``runs`` has each with its first word's number, length and smallest period, by
    first word and period. Of each run only the first period stays: the text is
    that of the other words, joined by single spaces.

    Words are separated by white space. Null and empty texts have no runs and an
    empty text. Every row is treated by itself, so repeated rows and rows without
    ``doc_id`` are kept; other columns are ignored.
    """
    def run(batches):
        for batch in batches:
            for block in text_blocks(batch.column(1)):
                words = split_words(block, WHITESPACE)
                runs = find_runs(words, least_words, least_periods)
                start, length, period = runs.T
                gone = covered(start + period, length - period, len(words.hashes))
                cuts = np.searchsorted(start, words.offsets)
                own = start - np.repeat(words.offsets[:-1], np.diff(cuts))
                lists = pa.ListArray.from_arrays(pa.array(cuts.astype(np.int32)), pa.StructArray.from_arrays(
                    [pa.array(own), pa.array(length.copy()), pa.array(period.copy())], ["start", "length", "period"]))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(block.first, block.rows), lists, joined(block.data, words, ~gone)],
                    ["doc_id", "runs", "collapsed_text"])

    return (documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
            .mapInArrow(run, f"doc_id long, runs {RUNS}, collapsed_text string"))
