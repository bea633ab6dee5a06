"""Jaccard join of documents on word shingles, by pivots and their regions.

One minus the Jaccard similarity of two shingle sets is a metric. Over a whole
corpus almost all distances are 1, so that no document tells others apart from
afar; what can be near is therefore found by min-hashes. Documents that agree in
``ROWS`` min-hashes of one of ``BANDS`` bands are neighbours, and two documents
at a similarity of 0.8 miss each other in all bands with a probability of 3 in a
billion.

The first document of every set of neighbours is a pivot, and its region holds
all its neighbours, so boundary documents lie in several regions. Distances from
the pivot are exact and divide the region into rings as wide as the greatest
distance of a link. By the triangle inequality, linked documents lie in the same
ring or in adjacent ones, so each ring is joined in a window with the ring
inside it. Documents that link with the pivot are connected already, and a
window all of whose documents are needs no more work.
Windows that still hold unconnected documents are joined exactly, in blocks of
a bounded size, which return no more links than connect their documents.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.llm.components import components, stored
from ledgerspark.llm.skew import select_rows
from ledgerspark.llm.words import WHITESPACE, mix, split_words, text_blocks, window_hashes

BANDS, ROWS = 50, 5
BLOCK_DOCUMENTS, BLOCK_SHINGLES = 512, 1_000_000
_RNG = np.random.default_rng(5)
_FACTORS = (_RNG.integers(0, 1 << 32, BANDS * ROWS, dtype=np.uint32) | np.uint32(1))[:, None]
_SHIFTS = _RNG.integers(0, 1 << 32, BANDS * ROWS, dtype=np.uint32)[:, None]
SKETCH = "doc_id long, n_shingles long, digest_a long, digest_b long, regions array<long>"
_PLACES = np.random.default_rng(6).integers(1, 1 << 63, ROWS, dtype=np.uint64) | np.uint64(1)


def shingle_sets(texts: pa.Array, size: int):
    """``(row, sorted distinct shingle hashes)`` of every text; A-Z count as a-z.
    A text of fewer words is one shingle, one without words none."""
    for block in text_blocks(texts):
        words = split_words(block, WHITESPACE, fold_case=True)
        starts, hashes = window_hashes(words, size)
        cuts = np.searchsorted(starts, words.offsets)
        for row in range(block.rows):
            first, last = words.offsets[row], words.offsets[row + 1]
            if last - first >= size:
                found = np.unique(hashes[cuts[row]:cuts[row + 1]])
            elif last > first:
                own = words.hashes[first:last]
                found = mix(np.array([np.bitwise_xor.reduce(mix(own + np.arange(len(own), dtype=np.uint64) + np.uint64(len(own))))]))
            else:
                found = np.zeros(0, np.uint64)
            yield block.first + row, found


def regions_of(shingles: np.ndarray) -> np.ndarray:
    """The set's region in each band."""
    low = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(BANDS * ROWS, np.iinfo(np.uint32).max, np.uint32)
    for at in range(0, len(low), 2048):
        np.minimum(least, ((low[None, at:at + 2048] ^ _SHIFTS) * _FACTORS).min(axis=1), out=least)
    mixed = mix(least.astype(np.uint64).reshape(BANDS, ROWS) * _PLACES)
    return mix(mixed.sum(axis=1, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64)).view(np.int64)


def _sketches(size: int):
    def run(batches):
        for batch in batches:
            counts, digests, regions = [], [], []
            for _, shingles in shingle_sets(batch.column(1), size):
                order = np.arange(1, 2 * len(shingles), 2, dtype=np.uint64)
                counts.append(len(shingles))
                digests.append((int(np.bitwise_xor.reduce(mix(shingles), initial=0)) >> 1, int((shingles * order).sum(dtype=np.uint64)) >> 1))
                regions.append(regions_of(shingles) if len(shingles) else np.zeros(0, np.int64))
            ends = np.concatenate([[0], np.cumsum([len(r) for r in regions])]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array([d[0] for d in digests], pa.int64()),
                 pa.array([d[1] for d in digests], pa.int64()),
                 pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.zeros(0, np.int64), *regions])))],
                ["doc_id", "n_shingles", "digest_a", "digest_b", "regions"])

    return run


def _sets(size: int):
    def run(batches):
        for batch in batches:
            found = [shingles.tobytes() for _, shingles in shingle_sets(batch.column(1), size)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.binary())], ["doc_id", "shingles"])

    return run


def _measured(percent: int):
    """Whether each row's document links with its pivot, and its ring around it."""
    def run(batches):
        for batch in batches:
            links, rings = [], []
            for first, second in zip(batch.column(3), batch.column(4)):
                a, b = (np.frombuffer(x.as_buffer(), np.uint64) for x in (first, second))
                both = int((a[np.minimum(np.searchsorted(a, b), len(a) - 1)] == b).sum())
                union = len(a) + len(b) - both
                links.append(100 * both >= percent * union)
                rings.append(100 * (union - both) // (max(100 - percent, 1) * union))
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(links, pa.bool_()), pa.array(rings, pa.int32())],
                                             ["pivot", "doc_id", "n_shingles", "is_link", "ring"])

    return run


def shared_counts(sets: list[np.ndarray], columns: int = 4096) -> np.ndarray:
    """How many shingles each two of the sets share, by products of 0/1 matrices."""
    rows = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    place = np.cumsum(times > 1) - 1   # only shingles of two sets or more matter
    use = times[column] > 1
    rows, column = rows[use], place[column[use]]
    order = np.argsort(column, kind="stable")
    rows, column = rows[order], column[order]
    shared = np.zeros((len(sets), len(sets)), np.float32)
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, columns):
        low, high = np.searchsorted(column, (first, first + columns))
        part = np.zeros((len(sets), columns), np.float32)
        part[rows[low:high], column[low:high] - first] = 1
        shared += part @ part.T
    return shared


def _joined_block(percent: int):
    """Links that connect what is connected within one block."""
    def run(table: pa.Table) -> pa.Table:
        ids = table["doc_id"].to_numpy()
        sets = [np.frombuffer(x.as_buffer(), np.uint64) for x in table["shingles"]]
        size = np.array([len(s) for s in sets], np.float64)
        shared = shared_counts(sets)
        near = 100 * shared >= percent * (size[:, None] + size[None] - shared)
        np.fill_diagonal(near, True)
        label, before = np.arange(len(ids)), None
        while before is None or (label != before).any():
            before = label
            label = np.where(near, label[None], len(ids)).min(axis=1)
        moved = label != np.arange(len(ids))
        return pa.table({"a": ids[label[moved]], "b": ids[moved]})

    return run


def ring_windows(measured: DataFrame, label: DataFrame) -> DataFrame:
    """``pivot``, ``window``, ``doc_id`` and ``n_shingles``: window ``i`` of a region holds
    rings ``i`` and ``i - 1``. Windows without their own ring repeat the one before,
    and those of a single component in ``label`` can add no link; neither is returned.
    """
    placed = (measured.join(label.withColumnRenamed("node", "doc_id"), "doc_id", "left")
              .withColumn("component", F.coalesce("component", "doc_id"))
              .withColumn("window", F.explode(F.array("ring", F.col("ring") + 1))))
    unsettled = (placed.groupBy("pivot", "window")
                 .agg(F.min("component").alias("low"), F.max("component").alias("high"), F.max("ring").alias("outer"))
                 .filter("low != high and outer = window").select("pivot", "window"))
    return placed.join(unsettled, ["pivot", "window"], "left_semi").select("pivot", "window", "doc_id", "n_shingles")


def window_blocks(windows: DataFrame) -> DataFrame:
    """``pivot``, ``window``, ``block`` and ``doc_id``: every two documents of a window meet in a block.

    A window is dealt into parts of about ``BLOCK_DOCUMENTS`` documents and
    ``BLOCK_SHINGLES`` shingles at most; each two parts make a block.
    """
    key = ["pivot", "window"]
    parts = windows.groupBy(*key).agg(F.greatest(F.ceil(F.count("*") / BLOCK_DOCUMENTS),
                                                   F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES)).cast("int").alias("parts"))
    dealt = windows.join(parts, key).withColumn("part", F.pmod(F.xxhash64("doc_id"), F.col("parts")).cast("int"))
    others = F.when(F.col("parts") == 1, F.array(F.lit(0))).otherwise(
        F.filter(F.sequence(F.lit(0), F.col("parts") - 1), lambda i: i != F.col("part")))
    return (dealt.withColumn("other", F.explode(others))
            .select(*key, F.struct(F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high")).alias("block"), "doc_id"))


def link_documents(documents: DataFrame, similarity_percent: int = 80, shingle_words: int = 5) -> DataFrame:
    """Per document: ``doc_id``, ``n_shingles`` and ``component_id``, the least
    ``doc_id`` that a chain of links reaches, itself included.

    Two documents link when they share ``similarity_percent`` of all their
    distinct shingles. Documents with equal sets are compared once. Null and
    empty texts have no shingles and no links. Rows without ``doc_id`` get a null
    component; repeated rows are returned each; other columns are ignored.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    sketches = stored(texts.mapInArrow(_sketches(shingle_words), SKETCH), "sketches")
    same = ["n_shingles", "digest_a", "digest_b"]
    classes = (sketches.filter("n_shingles > 0 and doc_id is not null").groupBy(*same)
               .agg(F.min("doc_id").alias("class_id")))
    of_class = stored(sketches.drop("regions").join(classes, same, "left"), "classes")
    banded = (sketches.join(of_class.filter("doc_id = class_id").select("doc_id").distinct(), "doc_id", "left_semi")
              .select(F.explode("regions").alias("band"), "doc_id", "n_shingles").repartition("band"))
    neighbours = (banded.groupBy("band").agg(F.min("doc_id").alias("pivot"), F.max("doc_id").alias("last"))
                  .filter("pivot != last").select("band", "pivot"))
    regions = stored(banded.join(neighbours, "band").select("pivot", "doc_id", "n_shingles").distinct(), "regions")
    sets = stored(select_rows(texts, regions, "doc_id").dropDuplicates(["doc_id"])
                  .mapInArrow(_sets(shingle_words), "doc_id long, shingles binary"), "sets")
    measured = stored(regions.filter("doc_id != pivot")
                      .join(sets.select("doc_id", F.col("shingles").alias("own")), "doc_id")
                      .join(sets.select(F.col("doc_id").alias("pivot"), F.col("shingles").alias("center")), "pivot")
                      .select("pivot", "doc_id", "n_shingles", "own", "center")
                      .mapInArrow(_measured(similarity_percent),
                                  "pivot long, doc_id long, n_shingles long, is_link boolean, ring int"), "measured")
    links = measured.filter("is_link").select(F.col("pivot").alias("a"), F.col("doc_id").alias("b"))
    # The pivot itself has been compared with its whole region.
    blocks = window_blocks(stored(ring_windows(measured, components(links)), "windows"))
    more = (blocks.join(sets, "doc_id").groupBy("pivot", "window", "block")
            .applyInArrow(_joined_block(similarity_percent), "a long, b long"))
    label = components(links.union(stored(more, "links"))).select(F.col("node").alias("class_id"), "component")
    return of_class.join(label, "class_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "class_id", "doc_id").alias("component_id"))


def keep_first(documents: DataFrame, similarity_percent: int = 80, shingle_words: int = 5) -> DataFrame:
    """The documents, with all their columns, but of each group of linked ones
    only that with the least ``doc_id``. Of rows with equal ``doc_id`` and text one
    is kept; rows without ``doc_id`` all are."""
    linked = link_documents(documents, similarity_percent, shingle_words)
    extra = linked.filter("component_id != doc_id").select("doc_id").distinct()
    kept = documents.join(extra, "doc_id", "left_anti")
    repeated = documents.filter("doc_id is not null").groupBy("doc_id").count().filter("count > 1").select("doc_id")
    return kept.join(repeated, "doc_id", "left_anti").union(
        kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"]))
