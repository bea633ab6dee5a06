"""Vectorised word and word-window hashing over Arrow string columns.

Texts are hashed straight from Arrow's byte buffer with numpy: a word's hash is
the difference of two prefix sums of a polynomial over its bytes, so no Python
string is made per word. Work proceeds in blocks of whole texts of about half a
megabyte, which bounds memory whatever the batch holds; a longer text forms a
block of its own, whose sums are taken in slices of a fixed size. All hashes are
64 bits wide and the same in every process.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 19
SLICE = 1 << 20
_RATIO = 0x9E3779B97F4A7C15 | 1
_RATIO_INVERSE = pow(_RATIO, -1, 1 << 64)


def byte_set(*ranges: tuple[int, int]) -> np.ndarray:
    """A 256-entry table that is True for the bytes in the inclusive ranges."""
    table = np.zeros(256, bool)
    for low, high in ranges:
        table[low:high + 1] = True
    return table


WHITESPACE = byte_set((0x20, 0x20), (0x09, 0x0D))
NEWLINE = byte_set((0x0A, 0x0A))
# Everything in ASCII that is neither a digit nor a lower- or upper-case letter.
PUNCTUATION = byte_set((0x00, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7F))

_BYTE_VALUES = np.random.default_rng(20240601).integers(1, 1 << 63, 256, dtype=np.uint64)
_FOLDED_VALUES = _BYTE_VALUES.copy()
_FOLDED_VALUES[0x41:0x5B] = _BYTE_VALUES[0x61:0x7B]


def _powers(ratio: int) -> np.ndarray:
    steps = np.full(SLICE, ratio, np.uint64)
    steps[0] = 1
    return np.cumprod(steps, dtype=np.uint64)


@lru_cache(maxsize=1)
def powers() -> tuple[np.ndarray, np.ndarray]:
    """The first ``SLICE`` powers of the polynomial's base and of its inverse."""
    return _powers(_RATIO), _powers(_RATIO_INVERSE)


def span_sums(n: int, values: Callable[[int, int], np.ndarray], starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The polynomial over ``values`` from each of ``starts`` to before each of ``ends``.

    Both are ascending places among ``n`` values, of which ``values(first, last)``
    returns a part. Prefix sums are only kept where a span starts or ends, so
    memory follows the number of spans, not ``n``.
    """
    up, down = powers()
    low, high, shift = (np.zeros(len(starts), np.uint64) for _ in range(3))
    before, scale, inverse = 0, 1, 1   # of the slice's first place
    for first in range(0, n + 1, SLICE):
        last = min(first + SLICE, n)
        sums = np.zeros(last - first + 1, np.uint64)
        np.cumsum(values(first, last) * up[:last - first], out=sums[1:])
        for places, found in ((starts, low), (ends, high)):
            a, b = np.searchsorted(places, (first, first + SLICE))
            found[a:b] = sums[places[a:b] - first] * np.uint64(scale) + np.uint64(before)
            if found is low:
                shift[a:b] = down[places[a:b] - first] * np.uint64(inverse)
        before = (before + int(sums[-1]) * scale) % (1 << 64)
        scale, inverse = (int(x[-1]) * y * r % (1 << 64) for x, y, r in
                          ((up, scale, _RATIO), (down, inverse, _RATIO_INVERSE)))
    high -= low
    high *= shift
    return high


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    out = values ^ (values >> np.uint64(32))
    out *= np.uint64(0xD6E8FEB86659FD93)
    out ^= out >> np.uint64(32)
    out *= np.uint64(0xD6E8FEB86659FD93)
    out ^= out >> np.uint64(32)
    return out


@dataclass
class Block:
    """Some consecutive texts of a column: rows ``first`` to ``first + rows``."""

    first: int
    data: np.ndarray      # bytes of the texts, one after the other
    offsets: np.ndarray   # rows + 1 positions into ``data``

    @property
    def rows(self) -> int:
        return len(self.offsets) - 1


def text_blocks(column: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[Block]:
    """The column's texts in blocks; a null text counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(bounds, bounds[first] + block_bytes, "right")) - 1
        last = min(max(last, first + 1), len(column))
        start = bounds[first]
        yield Block(first, raw[start:bounds[last]], bounds[first:last + 1] - start)
        first = last


@dataclass
class Words:
    """The words of a block: hashes, byte spans and each text's first word."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray   # rows + 1 positions into ``hashes``

    def owner(self) -> np.ndarray:
        """The row, within the block, that each word belongs to."""
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))


def split_words(block: Block, separators: np.ndarray, fold_case: bool = False) -> Words:
    """Runs of bytes that are no separators. ``fold_case`` hashes A-Z as a-z."""
    inside = ~separators[block.data]
    before = np.zeros(len(inside), bool)
    before[1:] = inside[:-1]
    edges = block.offsets[:-1]
    before[edges[edges < len(inside)]] = False
    after = np.zeros(len(inside), bool)
    after[:-1] = inside[1:]
    closing = block.offsets[1:]
    after[closing[closing > 0] - 1] = False
    starts = np.flatnonzero(inside & ~before)
    ends = np.flatnonzero(inside & ~after) + 1
    table = _FOLDED_VALUES if fold_case else _BYTE_VALUES
    sums = span_sums(len(inside), lambda first, last: table[block.data[first:last]], starts, ends)
    return Words(mix(sums), starts, ends, np.searchsorted(starts, block.offsets))


def prefix_hashes(block: Block, words: Words, size: int) -> np.ndarray:
    """A hash of the first ``size`` bytes of every word, A-Z counting as a-z."""
    found = np.full(len(words.starts), size, np.uint64)
    for i in range(size):
        at = words.starts + i
        inside = at < words.ends
        values = _FOLDED_VALUES[block.data[np.where(inside, at, 0)]]
        found = mix(found + np.where(inside, values, np.uint64(0)))
    return found


def window_hashes(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """``(starts, hashes)`` of every window of ``width`` consecutive words of
    one text; ``starts`` are positions into ``words.hashes``."""
    n = len(words.hashes)
    if n < width:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    left = np.repeat(words.offsets[1:], np.diff(words.offsets)) - np.arange(n)
    starts = np.flatnonzero(left >= width)
    return starts, mix(span_sums(n, lambda first, last: words.hashes[first:last], starts, starts + width))


def covered(starts: np.ndarray, lengths: np.ndarray | int, n: int) -> np.ndarray:
    """Which of ``n`` positions lie in any span ``[start, start + length)``."""
    change = np.zeros(n + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + lengths, -1)
    return np.cumsum(change[:-1]) > 0


def per_row(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of ``flags`` between consecutive ``offsets``."""
    sums = np.zeros(len(flags) + 1, np.int64)
    np.cumsum(flags, out=sums[1:])
    return np.diff(sums[offsets])


def repeated_in_row(hashes: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(any, later)``: which entries have an equal hash in the same row, and
    which of them have an earlier one."""
    keys = mix(hashes ^ mix(owner.astype(np.uint64) + np.uint64(1)))
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    later, either = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    later[order[1:][same]] = True
    either[order[1:][same]] = either[order[:-1][same]] = True
    return either, later


def ngram_buckets(block: Block, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """``(buckets, rows)`` of a block's words and word pairs, hashed
    to ``bits`` bits. Case and punctuation don't count, but a run of
    punctuation marks is a word too."""
    words = split_words(block, PUNCTUATION, fold_case=True)
    marks = split_words(block, ~PUNCTUATION | WHITESPACE)
    starts, pairs = window_hashes(words, 2)
    owner = words.owner()
    hashes = np.concatenate([words.hashes, pairs, marks.hashes])
    return (hashes >> np.uint64(64 - bits)).astype(np.int64), np.concatenate([owner, owner[starts], marks.owner()])
