"""Benchmark decontamination with suffix arrays over the training texts.

Every task sorts the suffixes of its texts, shard by shard, and looks up every
suffix of the benchmark's texts by binary search, one word deeper at a time.
That finds each verbatim match with its place and length, with no shuffle of
the training texts. Suffixes that begin with a word foreign to the benchmark
can match nothing and are left out of the arrays.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.llm.words import PUNCTUATION, Words, split_words, text_blocks

SHARD_BYTES = 1 << 20
MATCHES = "array<struct<item_id:string, item_start:int, start:int, length:int>>"


@dataclass
class TestSuffixes:
    """The suffixes of benchmark texts that begin a window, by place of their first word."""

    vocabulary: np.ndarray   # sorted word hashes
    words: np.ndarray        # every text's words as places in the vocabulary, from 1
    first: np.ndarray        # of each suffix, a position into ``words``
    depth: np.ndarray        # the window's length
    item: np.ndarray         # the text's number
    start: np.ndarray        # the suffix's place in its text


def test_suffixes(texts: list[str | None], window: int) -> TestSuffixes:
    """A window is ``window`` consecutive words of a text, or a shorter text as a whole."""
    hashes, lengths = [np.zeros(0, np.uint64)], []
    for block in text_blocks(pa.array(texts, pa.string())):
        words = split_words(block, PUNCTUATION, fold_case=True)
        hashes.append(words.hashes)
        lengths += np.diff(words.offsets).tolist()
    vocabulary, places = np.unique(np.concatenate(hashes), return_inverse=True)
    lengths = np.array(lengths, np.int64)
    begins = np.cumsum(lengths) - lengths
    count = np.where(lengths >= window, lengths - window + 1, np.minimum(lengths, 1))
    item = np.repeat(np.arange(len(lengths)), count)
    start = np.arange(len(item)) - np.repeat(np.cumsum(count) - count, count)
    return TestSuffixes(vocabulary, places + 1, begins[item] + start, np.minimum(lengths, window)[item], item, start)


def suffix_array(symbols: np.ndarray, at: np.ndarray, depth: int) -> np.ndarray:
    """Positions ``at`` ordered by the ``depth`` symbols from there on, by
    doubling: ranks by one length give the ranks by twice that length."""
    rank, length = symbols.astype(np.int64), 1
    while length < depth:
        ahead = np.zeros_like(rank)
        ahead[:-length] = rank[length:]
        rank = np.unique(rank * (int(rank.max()) + 1) + ahead, return_inverse=True)[1] + 1
        length *= 2
    return at[np.argsort(rank[at], kind="stable")]


def search(words: Words, tests: TestSuffixes) -> tuple[np.ndarray, np.ndarray]:
    """``(suffix, position)`` of every place where a test suffix's window occurs."""
    none = np.zeros(0, np.int64)
    if not len(tests.first) or not len(words.hashes):
        return none, none
    place = np.minimum(np.searchsorted(tests.vocabulary, words.hashes), len(tests.vocabulary) - 1)
    known = tests.vocabulary[place] == words.hashes
    # Runs of known words within one text; only a run at least as long as the
    # shortest window can hold one.
    n, opens = len(known), known.copy()
    opens[1:] &= ~known[:-1]
    edges = words.offsets[:-1][words.offsets[:-1] < n]
    opens[edges] = known[edges]
    starts = np.flatnonzero(opens)
    run = np.cumsum(opens) - 1
    lengths = np.bincount(run[known], minlength=len(starts)) if len(starts) else none
    useful = known & (lengths >= tests.depth.min())[np.maximum(run, 0)] if len(starts) else known
    positions = np.flatnonzero(useful)
    if not len(positions):
        return none, none
    # The runs one after the other, each closed by a 0, which matches no word.
    gap = np.cumsum(opens[positions]) - 1
    slots = np.arange(len(positions)) + gap
    depth = int(tests.depth.max())
    symbols = np.zeros(slots[-1] + 1 + depth, np.int64)
    symbols[slots] = place[positions] + 1
    where = np.zeros(len(symbols), np.int64)
    where[slots] = positions
    order = suffix_array(symbols, slots, depth)
    group, own, step = np.zeros(len(order), np.int64), np.zeros(len(tests.first), np.int64), len(tests.vocabulary) + 2
    low, high, alive = np.zeros_like(own), np.zeros_like(own), np.ones(len(own), bool)
    for deep in range(depth):
        # Suffixes that agree in their first ``deep`` words share a group, and
        # within it the next word ascends, so one sorted key serves the search.
        keys = group * step + symbols[order + deep]
        active = alive & (tests.depth > deep)
        wanted = own[active] * step + tests.words[tests.first[active] + deep]
        left, right = np.searchsorted(keys, wanted), np.searchsorted(keys, wanted, "right")
        group = np.concatenate([[0], np.cumsum(keys[1:] != keys[:-1])])
        low[active], high[active] = left, right
        alive[active] = right > left
        own[active] = group[np.minimum(left, len(group) - 1)]
    count = np.where(alive, high - low, 0)
    suffix = np.repeat(np.arange(len(count)), count)
    inner = np.arange(len(suffix)) - np.repeat(np.cumsum(count) - count, count)
    return suffix, where[order[low[suffix] + inner]]


def longest(tests: TestSuffixes, suffix: np.ndarray, position: np.ndarray) -> np.ndarray:
    """Windows that follow each other in both texts joined into longest matches:
    rows of item, place in the item, place among the words, length."""
    item, start, depth = tests.item[suffix], tests.start[suffix], tests.depth[suffix]
    order = np.lexsort((start, position - start, item))
    item, start, depth, position = item[order], start[order], depth[order], position[order]
    if not len(order):
        return np.zeros((0, 4), np.int64)
    opens = np.ones(len(order), bool)
    opens[1:] = (item[1:] != item[:-1]) | (position[1:] != position[:-1] + 1) | (start[1:] != start[:-1] + 1)
    first = np.flatnonzero(opens)
    last = np.append(first[1:], len(order)) - 1
    return np.column_stack([item[first], start[first], position[first], start[last] + depth[last] - start[first]])


def benchmark_parts(benchmark: DataFrame, part_chars: int) -> Iterator[list]:
    """The benchmark's rows in parts of about ``part_chars`` characters."""
    items = benchmark.select("item_id", F.col("text").cast("string").alias("text")).filter("text is not null")
    n = 1 + (items.agg(F.sum(F.length("text"))).first()[0] or 0) // part_chars
    for part in range(n):
        yield (items.filter(F.pmod(F.xxhash64("text"), F.lit(n)) == part) if n > 1 else items).collect()


def find_matches(documents: DataFrame, benchmark: DataFrame, window: int = 10,
                 part_chars: int = 8_000_000) -> DataFrame:
    """Per document: ``doc_id``, ``n_words``, ``n_hit`` (words inside a match) and
    ``matches``: ``item_id``, ``item_start``, ``start`` and ``length`` of each longest
    verbatim match of at least ``window`` words, or of a shorter text as a whole.

    Words are letters, digits and non-ASCII characters; A-Z count as a-z. The
    benchmark goes to the executors in parts of about ``part_chars`` characters,
    each looked up in all documents, so it may have any size. Null texts have no
    words. An item without id still marks words, with a null ``item_id``.
    Repeated rows and rows without ``doc_id`` are kept; other columns are ignored.
    """
    found = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    parts = benchmark_parts(benchmark, part_chars)
    items = next(parts)
    for following in chain(parts, [None]):
        found, items = _search_part(found, items, window, is_last=following is None), following
    found = found.select("doc_id", "n_words", F.array_sort(F.concat(*found.columns[2:])).alias("matches"))
    spans = "array_sort(transform(matches, m -> struct(m.start AS first, m.start + m.length AS last)))"
    n_hit = (f"aggregate({spans}, struct(0L AS n, 0 AS till), (a, m) -> struct("
             "a.n + greatest(0, m.last - greatest(a.till, m.first)) AS n, greatest(a.till, m.last) AS till), a -> a.n)")
    return found.select("doc_id", "n_words", F.expr(n_hit).alias("n_hit"), "matches")


def _search_part(texts: DataFrame, items: list, window: int, is_last: bool) -> DataFrame:
    """The rows with one more column of matches; the last part puts ``n_words`` in place of the text."""
    earlier = texts.columns[2:]
    names_out = ["doc_id", "n_words" if is_last else "text", *earlier, f"matches_{len(earlier)}"]
    tests = test_suffixes([r.text for r in items], window)
    names = pa.array([None if r.item_id is None else str(r.item_id) for r in items], pa.string())

    def run(batches):
        for batch in batches:
            for block in text_blocks(batch.column(1), SHARD_BYTES):
                words = split_words(block, PUNCTUATION, fold_case=True)
                found = longest(tests, *search(words, tests))
                found = found[np.lexsort((found[:, 0], found[:, 2]))]
                row = np.searchsorted(words.offsets, found[:, 2], "right") - 1
                numbers = (found[:, 1], found[:, 2] - words.offsets[row], found[:, 3])
                values = pa.StructArray.from_arrays(
                    [names.take(pa.array(found[:, 0])), *(pa.array(x.astype(np.int32)) for x in numbers)],
                    ["item_id", "item_start", "start", "length"])
                ends = pa.array(np.searchsorted(row, np.arange(block.rows + 1)).astype(np.int32))
                own = batch.slice(block.first, block.rows).columns
                yield pa.RecordBatch.from_arrays(
                    [own[0], pa.array(np.diff(words.offsets)) if is_last else own[1], *own[2:],
                     pa.ListArray.from_arrays(ends, values)], names_out)

    kinds = ["long", "long" if is_last else "string", *[MATCHES] * (len(earlier) + 1)]
    return texts.mapInArrow(run, ", ".join(f"{name} {kind}" for name, kind in zip(names_out, kinds)))


def clean_documents(documents: DataFrame, benchmark: DataFrame, window: int = 10,
                    part_chars: int = 8_000_000) -> DataFrame:
    """The documents, with all their columns, that hold no benchmark passage."""
    at = documents.columns.index("text")

    def without(tests: TestSuffixes):
        def run(batches):
            for batch in batches:
                clean = np.ones(len(batch), bool)
                for block in text_blocks(batch.column(at), SHARD_BYTES):
                    words = split_words(block, PUNCTUATION, fold_case=True)
                    _, places = search(words, tests)
                    clean[block.first + np.searchsorted(words.offsets, places, "right") - 1] = False
                yield batch.filter(pa.array(clean))

        return run

    for items in benchmark_parts(benchmark, part_chars):
        documents = documents.mapInArrow(without(test_suffixes([r.text for r in items], window)), documents.schema)
    return documents
