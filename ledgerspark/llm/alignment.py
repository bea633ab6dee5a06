"""Alignment of two tokenizers' tokens over the same texts.

Texts are tokenized whole by both vocabularies: one byte-level, with a space ahead of
the text, and one of pieces, which adds that space itself. Where both have a token
that ends at the same byte, and both next tokens begin with a space, the text is cut
into windows. A window's alignment depends on its token ids alone, so of the windows
with equal tuples of ids only one is aligned.

Neither vocabulary has a token that goes on over a space after another sign, so texts
are handed to the tokenizers in segments that begin there. Each distinct one is encoded
once, with the ids that the whole text would get.
"""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerspark.llm.components import stored
from ledgerspark.llm.words import Block, per_row, text_blocks

KEPT = 1 << 19       # distinct segments that a worker keeps
TOGETHER = 256       # segments in one call of a tokenizer
FREQUENT = 1 << 19   # pairs whose counts go to all workers
BLOCK_BYTES = 1 << 21
ALIGNED = ("doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, pairs array<long>, "
           "times array<int>")
SCORED = "row long, n_best long, count_sum long, rare array<struct<pair:long, times:int>>"


def bounds_of(lengths: np.ndarray) -> np.ndarray:
    """Where lists of these lengths begin when they follow each other, and where the last ends."""
    return np.concatenate([[0], np.cumsum(lengths)])


def take_lists(values: np.ndarray, bounds: np.ndarray, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The lists of these numbers one after the other, and their bounds."""
    first = bounds[numbers]
    found = bounds_of(bounds[numbers + 1] - first)
    return values[np.repeat(first - found[:-1], np.diff(found)) + np.arange(found[-1])], found


def as_strings(bounds: np.ndarray, data: np.ndarray) -> pa.Array:
    return pa.LargeStringArray.from_buffers(len(bounds) - 1, pa.py_buffer(np.ascontiguousarray(bounds)),
                                            pa.py_buffer(np.ascontiguousarray(data)))


class Vocabulary:
    """The bytes that each id stands for, and what was encoded so far."""

    def __init__(self, tokens: list[bytes], encode):
        self.encode = encode   # texts, each with a space ahead, to lists of ids
        self.data = np.frombuffer(b"".join(tokens), np.uint8)
        self.size = np.array([len(t) for t in tokens])
        self.bounds = bounds_of(self.size)
        self.spaced = np.array([t[:1] == b" " for t in tokens])
        self.names = pa.array([str(i) for i in range(len(tokens))])
        self.forget()

    def forget(self) -> None:
        self.ids, self.ends, self.n = np.zeros(1 << 16, np.int32), np.zeros(1 << 16, np.int64), 0

    def learn(self, joined: list[str], single: list[str], ends: np.ndarray) -> None:
        """Encode texts of many segments each, which close at the bytes ``ends``, and then
        texts of one segment."""
        some = np.array([i for ids in self.encode(joined) for i in ids], np.int32)
        alone = self.encode(single)
        cuts = np.searchsorted(np.cumsum(self.size[some]), ends) + 1
        new = np.concatenate([some, np.array([i for ids in alone for i in ids], np.int32)])
        cuts = np.concatenate([cuts, len(some) + np.cumsum([len(ids) for ids in alone], dtype=np.int64)])
        start = self.ends[self.n]
        while start + len(new) > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros_like(self.ids)])
        while self.n + len(cuts) >= len(self.ends):
            self.ends = np.concatenate([self.ends, np.zeros_like(self.ends)])
        self.ids[start:start + len(new)] = new
        self.ends[self.n + 1:self.n + 1 + len(cuts)] = start + cuts
        self.n += len(cuts)

    def spells(self, first: int, segments: Block) -> np.ndarray:
        """Which of the segments learned from number ``first`` on their tokens spell."""
        ids, cuts = take_lists(self.ids, self.ends, np.arange(first, self.n))
        fits = per_row(self.size[ids], cuts) == np.diff(segments.offsets)
        ids = ids[np.repeat(fits, np.diff(cuts))]
        wanted, bounds = take_lists(segments.data, segments.offsets, np.flatnonzero(fits))
        fits[fits] = per_row(take_lists(self.data, self.bounds, ids)[0] != wanted, bounds) == 0
        return fits


def byte_of_sign() -> dict[str, int]:
    """The byte that each sign of a byte-level vocabulary stands for: printable ones
    of Latin-1 for themselves, the others in order for U+0100 and on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def segment_starts(block: Block) -> np.ndarray:
    """Where the block's texts begin, and each space inside them at which neither
    vocabulary joins what comes before with what follows."""
    data = block.data
    space, sign = data == 0x20, (data > 0x20) & (data < 0x7F)
    cut = np.zeros(len(data), bool)
    cut[1:-1] = space[1:-1] & (sign[:-2] | ((data[:-2] >= 0x80) & sign[2:]))
    cut[np.maximum(block.offsets[1:] - 1, 0)] = False   # a closing space stays with its word
    cut[block.offsets[:-1]] = True
    return np.flatnonzero(cut)


def distinct_lists(values: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(representatives, classes)``: a list's number for each distinct list of 32-bit
    integers, and the class of every list."""
    keys = pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, [None, pa.py_buffer(bounds * 4), pa.py_buffer(values)])
    coded = keys.dictionary_encode()
    classes = coded.indices.to_numpy().astype(np.int64)
    representatives = np.zeros(len(coded.dictionary), np.int64)
    representatives[classes[::-1]] = np.arange(len(classes))[::-1]
    return representatives, classes


def join_lists(texts: pa.Array, bounds: np.ndarray, separator: str) -> pa.Array:
    return pc.binary_join(pa.LargeListArray.from_arrays(pa.array(bounds), texts), separator)


class Aligner:
    """Tokenizes and aligns blocks of texts, and keeps the ids of the segments it met."""

    def __init__(self, byte_level: str, pieces: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        first, second = Tokenizer.from_file(byte_level), SentencePieceProcessor(model_file=pieces)
        first.encode_special_tokens = True   # their spelling inside a text is text
        signs = byte_of_sign()
        self.a = Vocabulary([bytes(signs.get(s, 0) for s in first.id_to_token(i) or "") for i in range(first.get_vocab_size())],
                            lambda texts: [x.ids for x in first.encode_batch(texts, add_special_tokens=False)])
        self.b = Vocabulary([bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode()
                             for i in range(second.get_piece_size()) for p in [second.id_to_piece(i)]],
                            lambda texts: second.encode([t[1:] for t in texts], num_threads=1))
        self.forget()

    def forget(self) -> None:
        self.segments: dict[str, int] = {}
        self.verified = np.zeros(0, bool)
        self.a.forget()
        self.b.forget()

    def segment_numbers(self, segments: pa.Array) -> np.ndarray:
        """The number under which both vocabularies keep each segment's ids."""
        coded = segments.dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        if len(self.segments) + len(distinct) > KEPT:
            self.forget()
        if new := [s for s in distinct if s not in self.segments]:
            # After a sign of ASCII any segment can follow without changing ids.
            plain = [s for s in new if "!" <= s[-1] <= "~" and "▁" not in s]
            single = [s for s in new if not ("!" <= s[-1] <= "~" and "▁" not in s)]
            joined = ["".join(plain[i:i + TOGETHER]) for i in range(0, len(plain), TOGETHER)]
            block, n = next(text_blocks(pa.array(plain + single), 1 << 62)), self.a.n
            for vocabulary in (self.a, self.b):
                vocabulary.learn(joined, single, block.offsets[1:len(plain) + 1])
            self.verified = np.concatenate([self.verified, self.a.spells(n, block) & self.b.spells(n, block)])
            self.segments.update(zip(plain + single, range(n, self.a.n)))
        return np.array([self.segments[s] for s in distinct], np.int64)[coded.indices.to_numpy()]

    def align_windows(self, a: np.ndarray, b: np.ndarray, cuts_a: np.ndarray, cuts_b: np.ndarray):
        """``(links, bounds, n_groups, groups)`` of windows whose tokens follow each other.

        Between two neighbouring ends of tokens, of either vocabulary, lie bytes of
        exactly one token of each, and these two link.
        """
        ends_a, ends_b = np.cumsum(self.a.size[a]), np.cumsum(self.b.size[b])
        ends = np.union1d(ends_a, ends_b)
        links = a[np.searchsorted(ends_a, ends)].astype(np.int64) * len(self.b.size) + b[np.searchsorted(ends_b, ends)]
        shared = np.intersect1d(ends_a, ends_b, assume_unique=True)
        of_a, of_b = (bounds_of(np.diff(np.searchsorted(x, shared), prepend=-1)) for x in (ends_a, ends_b))
        groups = pc.binary_join_element_wise(join_lists(self.a.names.take(pa.array(a)), of_a, ","),
                                             join_lists(self.b.names.take(pa.array(b)), of_b, ","), "|")
        closing = ends_a[cuts_a[1:] - 1]
        of_window = np.concatenate([[0], np.searchsorted(shared, closing) + 1])
        return (links, np.concatenate([[0], np.searchsorted(ends, closing) + 1]), np.diff(of_window),
                join_lists(groups, of_window, ";"))

    def align(self, block: Block) -> list[pa.Array]:
        """The columns of ``ALIGNED`` but for ``doc_id``. Each text has a space ahead."""
        starts = segment_starts(block)
        numbers = self.segment_numbers(as_strings(np.append(starts, len(block.data)), block.data))
        cuts = np.searchsorted(starts, block.offsets)
        # Texts that either vocabulary can't render, and empty ones, have no tokens.
        sound = (per_row(~self.verified[numbers], cuts) == 0) & (np.diff(block.offsets) > 1)
        numbers = numbers[np.repeat(sound, np.diff(cuts))]
        cuts = bounds_of(np.diff(cuts) * sound)
        (a, in_a), (b, in_b) = (take_lists(v.ids, v.ends, numbers) for v in (self.a, self.b))
        # Windows close at shared ends before tokens that both begin with a space, as every text does.
        shared, at_a, at_b = np.intersect1d(np.cumsum(self.a.size[a]), np.cumsum(self.b.size[b]), assume_unique=True, return_indices=True)
        anchor = np.append(self.a.spaced[a[1:]], True)[at_a] & np.append(self.b.spaced[b[1:]], True)[at_b]
        cuts_a, cuts_b = (np.concatenate([[0], x[anchor] + 1]) for x in (at_a, at_b))
        # A window's key: its ids of the first vocabulary, then those of the second above them.
        keys = np.zeros(len(a) + len(b), np.int32)
        keys[np.arange(len(a)) + np.repeat(cuts_b[:-1], np.diff(cuts_a))] = a
        keys[np.arange(len(b)) + np.repeat(cuts_a[1:], np.diff(cuts_b))] = b + len(self.a.size)
        chosen, windows = distinct_lists(keys, cuts_a + cuts_b)
        (own_a, own_cuts_a), (own_b, own_cuts_b) = take_lists(a, cuts_a, chosen), take_lists(b, cuts_b, chosen)
        links, in_links, n_groups, groups = self.align_windows(own_a, own_b, own_cuts_a, own_cuts_b)
        of_text = np.searchsorted(cuts_a, in_a[cuts])   # the first window of each text
        links, in_links = take_lists(links, in_links, windows)
        n_links = np.diff(in_links[of_text])
        span = len(self.a.size) * len(self.b.size)
        pairs, times = np.unique(np.repeat(np.arange(block.rows), n_links) * span + links, return_counts=True)
        ends = np.searchsorted(pairs, np.arange(block.rows + 1) * span).astype(np.int32)
        first, second = np.divmod(pairs % span, len(self.b.size))
        return [pa.array(np.diff(in_a[cuts])), pa.array(np.diff(in_b[cuts])), pa.array(per_row(n_groups[windows], of_text)),
                pa.array(n_links), join_lists(groups.take(pa.array(windows)), of_text, ";").cast(pa.string()),
                pa.ListArray.from_arrays(ends, pa.array(first << 32 | second)),
                pa.ListArray.from_arrays(ends, pa.array(times.astype(np.int32)))]


@lru_cache(maxsize=1)
def aligner(byte_level: str, pieces: str) -> Aligner:
    """The worker's aligner, kept between tasks."""
    return Aligner(byte_level, pieces)


def align_tokens(documents: DataFrame, byte_level: str, pieces: str) -> DataFrame:
    """Per document: ``doc_id``, ``n_a`` and ``n_b`` (tokens of each vocabulary),
    ``n_groups``, ``n_links``, ``groups``, ``pairs`` and ``times``.

    Groups are the tokens between two bytes at which tokens of both vocabularies
    end, as text: ``a1,a2|b1;a3|b2,b3`` with the ids in order. Tokens link where they
    share bytes. ``pairs`` has each distinct pair of linked ids, the first times 2**32
    plus the second, and ``times`` how many links it has in the document.

    ``byte_level`` and ``pieces`` are the files of a byte-level ``tokenizers`` vocabulary
    and of a ``sentencepiece`` model. A text that is null or empty, or whose tokens of
    either kind don't spell it, has no tokens. Repeated rows and rows without ``doc_id``
    are kept; other columns are ignored.
    """
    def run(batches):
        for batch in batches:
            for block in text_blocks(batch.column(1), BLOCK_BYTES):
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(block.first, block.rows), *aligner(byte_level, pieces).align(block)],
                    [field.split()[0] for field in ALIGNED.split(", ")])

    spaced = F.concat(F.lit(" "), F.coalesce(F.col("text").cast("string"), F.lit("")))
    return documents.select(F.col("doc_id").cast("long"), spaced).mapInArrow(run, ALIGNED)


def count_pairs(aligned: DataFrame) -> DataFrame:
    """``pair``, ``n`` (documents that link it) and ``is_best``: no pair of the same first id has more."""
    counts = aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("n"))
    same_first = Window.partitionBy(F.shiftright("pair", 32))   # at most one row per id of the second vocabulary
    return counts.withColumn("is_best", F.col("n") == F.max("n").over(same_first))


def score_links(aligned: DataFrame, frequent: int = FREQUENT) -> DataFrame:
    """``aligned``, from :func:`align_tokens`, with ``n_best`` and ``count_sum`` in place of
    ``pairs`` and ``times``: how many links are of a best pair, and all links' counts together.

    Counts cover all documents. Those of the ``frequent`` commonest pairs, a table of
    fixed size, go to every worker; the others are joined, so no pair that many
    documents hold is shuffled.
    """
    rows = stored(aligned.withColumn("row", F.monotonically_increasing_id()), "aligned")
    counts = stored(count_pairs(rows), "pairs")
    top = counts.orderBy(F.desc("n"), "pair").limit(frequent).toPandas()
    rare = counts.limit(0)
    if len(top) == frequent:
        n, pair = (int(top[c].iloc[-1]) for c in ("n", "pair"))
        rare = counts.filter((F.col("n") < n) | ((F.col("n") == n) & (F.col("pair") > pair)))
    top = top.sort_values("pair")
    known, number, is_best = (top[c].to_numpy() for c in ("pair", "n", "is_best"))

    def run(batches):
        for batch in batches:
            ends = batch.column(1).offsets.to_numpy()
            ends, first = ends - ends[0], ends[0]
            pairs, times = (batch.column(i).values.to_numpy()[first:first + ends[-1]] for i in (1, 2))
            at = np.minimum(np.searchsorted(known, pairs), max(len(known) - 1, 0))
            found = known[at] == pairs if len(known) else np.zeros(len(pairs), bool)
            links = np.where(found, times, 0).astype(np.int64)
            others = pa.StructArray.from_arrays([pa.array(pairs[~found]), pa.array(times[~found])], ["pair", "times"])
            cuts = np.concatenate([[0], np.cumsum(~found)])[ends].astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(per_row(links * is_best[at], ends)), pa.array(per_row(links * number[at], ends)),
                 pa.ListArray.from_arrays(pa.array(cuts), others)], ["row", "n_best", "count_sum", "rare"])

    scored = stored(rows.select("row", "pairs", "times").mapInArrow(run, SCORED), "scored")
    more = (scored.select("row", F.inline("rare")).join(rare, "pair").groupBy("row")
            .agg(F.sum(F.when(F.col("is_best"), F.col("times")).otherwise(0)).alias("more_best"),
                 F.sum(F.col("n") * F.col("times")).alias("more_sum")))
    total = scored.join(more, "row", "left").select(
        "row", (F.col("n_best") + F.coalesce("more_best", F.lit(0))).alias("n_best"),
        (F.col("count_sum") + F.coalesce("more_sum", F.lit(0))).alias("count_sum"))
    return rows.drop("pairs", "times").join(total, "row").drop("row")
