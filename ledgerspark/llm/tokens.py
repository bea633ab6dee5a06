"""Whole-text tokenization with a ``tokenizers`` vocabulary, word by word.

A byte-pair vocabulary that splits at white space gives each word the same ids
wherever it stands, so a worker encodes each distinct word once with the
``tokenizers`` library and assembles the texts' ids from a bounded store of
words. The ids are those that ``Tokenizer.encode`` returns for the whole text.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ledgerspark.llm.words import Block, text_blocks

TRAILING = ".,;:!?|*&%$#)\"'-"

# White space of any kind separates words alike. Special tokens are recognised
# by their exact spelling; any other text is lower-cased by the vocabulary.
_SPACED = np.arange(256, dtype=np.uint8)
_SPACED[9:14] = 32
_LOWERED = _SPACED.copy()
_LOWERED[65:91] += 32


def vocabulary_path(path: str | None, name: str = "word_bpe_49k.json") -> str:
    """``path``, or ``name`` in the folder that ``TOKENIZER_DIR`` names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], name)


class TextEncoder:
    """Ids of texts under one vocabulary, with at most ``capacity`` words kept."""

    def __init__(self, path: str, capacity: int = 1_000_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        size = self.tokenizer.get_vocab_size()
        self.dtype = np.uint16 if size <= 1 << 16 else np.uint32
        self.ends_word = np.zeros(size, bool)
        for token, number in self.tokenizer.get_vocab().items():
            self.ends_word[number] = token.endswith("</w>")
        self.capacity = capacity
        self.clear()

    def clear(self) -> None:
        self.slots: dict[str, int] = {"": 0}
        self.ids = np.zeros(1 << 20, self.dtype)
        self.bounds = np.zeros((1 << 18, 2), np.int64)   # first id and number of ids by slot
        self.n_ids = 0

    def _keep(self, words: list[str], ids: np.ndarray, lengths: np.ndarray) -> None:
        first = len(self.slots)
        while self.n_ids + len(ids) > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros_like(self.ids)])
        while first + len(words) > len(self.bounds):
            self.bounds = np.concatenate([self.bounds, np.zeros_like(self.bounds)])
        self.ids[self.n_ids:self.n_ids + len(ids)] = ids
        self.bounds[first:first + len(words), 0] = self.n_ids + np.cumsum(lengths) - lengths
        self.bounds[first:first + len(words), 1] = lengths
        self.n_ids += len(ids)
        self.slots.update(zip(words, range(first, first + len(words))))

    def _encode(self, words: list[str]) -> None:
        """Encode new words one by one."""
        found = [x.ids for x in self.tokenizer.encode_batch(words, add_special_tokens=False)]
        lengths = np.array([len(x) for x in found], np.int64)
        self._keep(words, np.array([i for x in found for i in x], self.dtype), lengths)

    def _encode_letters(self, words: list[str], together: int = 256) -> None:
        """Encode new words of letters only, many to a call: each gives one run
        of ids that closes with an end-of-word token."""
        for at in range(0, len(words), together):
            some = words[at:at + together]
            ids = np.array(self.tokenizer.encode(" ".join(some), add_special_tokens=False).ids, np.int64)
            closing = np.flatnonzero(self.ends_word[ids]) if len(ids) else ids
            if len(closing) == len(some) and closing[-1] == len(ids) - 1:
                self._keep(some, ids.astype(self.dtype), np.diff(closing, prepend=-1))
            else:
                self._encode(some)

    def _learn(self, chunks: list[str]) -> None:
        letters, other, joined = {}, {}, []
        for chunk in chunks:
            core = chunk.rstrip(TRAILING)
            if chunk.isalpha():
                letters[chunk] = None
            elif core != chunk and core.isalpha():
                tail = chunk[len(core):]
                joined.append((chunk, core, tail))
                if core not in self.slots:
                    letters[core] = None
                if tail not in self.slots:
                    other[tail] = None
            else:
                other[chunk] = None
        self._encode_letters(list(letters))
        if other:
            self._encode(list(other))
        if joined:
            pairs = np.array([(self.slots[core], self.slots[tail]) for _, core, tail in joined])
            firsts, lengths = self.bounds[pairs, 0].ravel(), self.bounds[pairs, 1]
            self._keep([x[0] for x in joined], self._gather(firsts, lengths.ravel()), lengths.sum(axis=1))

    def _gather(self, firsts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        before = np.cumsum(lengths) - lengths
        return self.ids[np.repeat(firsts - before, lengths) + np.arange(int(lengths.sum()))]

    def encode(self, block: Block, end_id: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """``(ids, offsets)``: the ids of a block's texts in order, and where
        each text's ids begin. ``end_id`` is appended to every text."""
        special = b"<|" in block.data.tobytes()
        data = (_SPACED if special else _LOWERED)[block.data]
        texts = pa.LargeStringArray.from_buffers(block.rows, pa.py_buffer(np.ascontiguousarray(block.offsets)),
                                                 pa.py_buffer(data))
        lists = pc.split_pattern(texts, " ")
        bounds = lists.offsets.to_numpy()
        coded = lists.flatten().dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        if len(self.slots) + len(distinct) > self.capacity:
            self.clear()
        if new := [x for x in distinct if x not in self.slots]:
            self._learn(new)
        slots = np.array([self.slots[x] for x in distinct], np.int64)[coded.indices.to_numpy()]
        lengths = self.bounds[slots, 1]
        ids = self._gather(self.bounds[slots, 0], lengths)
        sums = np.concatenate([[0], np.cumsum(lengths)])
        offsets = sums[bounds]
        if end_id is not None:
            ids = np.insert(ids, offsets[1:], end_id)
            offsets = offsets + np.arange(len(offsets))
        return ids, offsets


@lru_cache(maxsize=2)
def encoder(path: str) -> TextEncoder:
    """The worker's encoder for a vocabulary file, kept between tasks."""
    return TextEncoder(path)


def encoded_rows(texts: pa.Array, path: str, end_id: int | None,
                 block_bytes: int = 1 << 22) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``(first row, ids, offsets)`` for consecutive slices of a text column."""
    for block in text_blocks(texts, block_bytes):
        yield block.first, *encoder(path).encode(block, end_id)
