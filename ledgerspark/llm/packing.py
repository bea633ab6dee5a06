"""Cost-balanced packing of documents into fixed-length training sequences.

A piece of ``n`` tokens costs ``n + quadratic * n * n``: its linear layers and
its attention. Pieces are placed longest first, each into the sequence of least
cost so far that still has room, which evens out the work per sequence. Where
no sequence has room for a whole piece it is cut, so sequences end up full.

Each task packs its own documents in groups of about a million tokens, with no
shuffle. What remains of a group fills sequences whose lengths are powers of
two, so that no sequence needs padding.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.llm.tokens import encoded_rows

SCHEMA = ("doc_id long, start long, length long, doc_tokens long, sequence_id long, sequence_length int, "
          "offset long, ids binary")


def assign(lengths: list[int], capacity: int, quadratic: float) -> list[tuple[int, int, int, int, int, int]]:
    """``(document, start, length, sequence, sequence length, offset)`` of every piece."""
    pieces = []   # longest first: (-length, document, start)
    for document, n in enumerate(lengths):
        pieces += [(-min(capacity, n - start), document, start) for start in range(0, n, capacity)]
    heapq.heapify(pieces)
    n_full = sum(lengths) // capacity
    by_room = [[] for _ in range(capacity + 1)]   # of sequences: (cost, sequence)
    least = np.full(capacity + 1, np.inf)         # cost of the cheapest by room
    if n_full:
        by_room[capacity] = [(0.0, s) for s in range(n_full)]
        least[capacity] = 0.0
    placed = []
    while pieces:
        size, document, start = heapq.heappop(pieces)
        size = -size
        room = size + int(least[size:].argmin())
        if least[room] == np.inf:
            open_rooms = np.flatnonzero(least[1:size] < np.inf)
            if not len(open_rooms):
                heapq.heappush(pieces, (-size, document, start))
                break
            room = int(open_rooms[-1]) + 1
            heapq.heappush(pieces, (room - size, document, start + room))
            size = room
        cost, sequence = heapq.heappop(by_room[room])
        least[room] = by_room[room][0][0] if by_room[room] else np.inf
        placed.append((document, start, size, sequence, capacity, capacity - room))
        left = room - size
        if left:
            heapq.heappush(by_room[left], (cost + size + quadratic * size * size, sequence))
            least[left] = by_room[left][0][0]
    rest, sequence, filled, room = -sum(p[0] for p in pieces), n_full - 1, 0, 0
    while pieces:
        size, document, start = heapq.heappop(pieces)
        if not room:
            sequence, filled, room = sequence + 1, 0, 1 << (rest.bit_length() - 1)
            whole = room
        taken = min(-size, room)
        placed.append((document, start, taken, sequence, whole, filled))
        filled, room, rest = filled + taken, room - taken, rest - taken
        if taken < -size:
            heapq.heappush(pieces, (size + taken, document, start + taken))
    return sorted(placed)


def pack(documents: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 1,
         quadratic: float = 1 / 4096, group_tokens: int = 1 << 20) -> DataFrame:
    """Pieces of all documents, each with its place in a sequence and its ids.

    ``start`` counts the document's ids before the piece, ``ids`` holds little-endian
    unsigned 32-bit numbers, and ``offset`` is the piece's place in sequence
    ``sequence_id``, which holds ``sequence_length`` tokens: ``capacity``, or a
    smaller power of two. A null or empty text consists of ``end_id`` alone.
    Repeated rows are packed each; other columns are ignored.
    """
    def run(batches):
        first = TaskContext.get().partitionId() << 36
        keys, parts, sizes, held = [], [], [], 0

        def flush():
            nonlocal first
            placed = np.array(assign(sizes, capacity, quadratic), np.int64)
            document, start, length, sequence, whole, offset = placed.T
            n = np.array(sizes, np.int64)
            ids = np.concatenate(parts).astype("<u4")
            ends = np.concatenate([[0], np.cumsum(length) * 4]).astype(np.int32)
            out = pa.RecordBatch.from_arrays([
                pa.concat_arrays(keys).take(pa.array(document)), pa.array(start), pa.array(length), pa.array(n[document]),
                pa.array(sequence + first), pa.array(whole.astype(np.int32)), pa.array(offset),
                pa.Array.from_buffers(pa.binary(), len(ends) - 1, [None, pa.py_buffer(ends), pa.py_buffer(ids)])],
                ["doc_id", "start", "length", "doc_tokens", "sequence_id", "sequence_length", "offset", "ids"])
            first += int(sequence.max()) + 1
            return out

        for batch in batches:
            for row, ids, offsets in encoded_rows(batch.column(1), tokenizer, end_id, group_tokens):
                keys.append(batch.column(0).slice(row, len(offsets) - 1))
                parts.append(ids)
                sizes += np.diff(offsets).tolist()
                held += len(ids)
                if held >= group_tokens:
                    yield flush()
                    keys, parts, sizes, held = [], [], [], 0
        if sizes:
            yield flush()

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, SCHEMA)
