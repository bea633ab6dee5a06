"""Line deduplication with a log-template tree.

Boilerplate lines differ in a few fields only: a year, a name, a number. A tree
of fixed depth sorts lines as a log parser does, by their number of words and
then their leading words, words with digits counting alike. Within a leaf a
word that few documents have at its place is a variable field; the others make
up the line's template. Templates that recur in enough unlike documents are
boilerplate, and their lines are dropped wherever they occur. Short lines have
too few words for fields other than numbers: all their words lead to the leaf,
which is their template, and as headings recur too, they need more documents.

Copies of one text all share its lines, which makes none of them boilerplate.
So each document has a sketch of ``PLACES`` min-hashes of its word pairs. Near
copies agree in many of them, and a template needs a fixed number of documents
of which no two have like sketches, however many copies there are besides.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerspark.llm.components import stored
from ledgerspark.llm.words import NEWLINE, WHITESPACE, Block, byte_set, mix, split_words, text_blocks, window_hashes

_DIGITS = byte_set((0x30, 0x39))
LINE = "leaf long, doc_id long, line int, context long, low long, high long, words int, numbers int"
WORD = "leaf long, place int, word long, doc_id long, line int, context long, low long, high long"
PLACES = 16
ALIKE_BITS = 42   # of 128; a min-hash that differs changes 4 bits on average
PARTS = 256   # into which the documents of a template are dealt
_NONE = np.iinfo(np.uint64).max


def min_hashes(owner: np.ndarray, pairs: np.ndarray, rows: int) -> tuple[np.ndarray, np.ndarray]:
    """The least word pair of each text, and its sketch: one byte per min-hash, as two numbers.

    Pairs are dealt into ``PLACES`` by their hash and each place keeps its least;
    a place without pairs takes over that of the next one that has some.
    """
    least = np.full(rows * PLACES, _NONE, np.uint64)
    np.minimum.at(least, owner * PLACES + (pairs % np.uint64(PLACES)).astype(np.int64), pairs)
    least = least.reshape(rows, PLACES)
    filled = least.copy()
    for step in range(1, PLACES):
        after = np.roll(least, -step, axis=1)
        take = (filled == _NONE) & (after != _NONE)
        filled[take] = mix(after[take] + np.uint64(step))
    return least.min(axis=1), (mix(filled) >> np.uint64(56)).astype(np.uint8).view(np.int64)


def parsed_lines(block: Block, depth: int, least_words: int) -> dict[str, np.ndarray]:
    """The lines of a block that have words: text and line number, leaf, first
    word, number of words and of those with digits; and every word with fields
    masked. All words of lines below ``least_words`` lead to the leaf."""
    words = split_words(block, WHITESPACE)
    digits = np.concatenate([[0], np.cumsum(_DIGITS[block.data])])
    tokens = np.where(digits[words.ends] > digits[words.starts], np.uint64(1), words.hashes)
    breaks = np.concatenate([[0], np.cumsum(NEWLINE[block.data])])
    owner = words.owner()
    line = breaks[words.starts] - breaks[block.offsets[owner]]
    opens = np.ones(len(tokens), bool)
    opens[1:] = (owner[1:] != owner[:-1]) | (line[1:] != line[:-1])
    first = np.flatnonzero(opens)
    size = np.diff(np.append(first, len(tokens)))
    leaf = mix(size.astype(np.uint64))
    leading = np.where(size < least_words, size, min(depth, least_words))
    for i in range(int(leading.max(initial=0))):
        use = leading > i
        leaf[use] = mix(leaf[use] * np.uint64(31) + tokens[first[use] + i])
    numbers = np.diff(np.concatenate([[0], np.cumsum(tokens == 1)])[np.append(first, len(tokens))])
    starts, pairs = window_hashes(words, 2)
    context, sketch = min_hashes(owner[starts], pairs, block.rows)
    return {"row": owner[first], "line": line[first], "leaf": leaf, "first": first, "size": size, "numbers": numbers, "tokens": tokens,
            "context": context, "sketch": sketch}


def _recurring(rows: DataFrame, keys: list[str], least: int) -> DataFrame:
    """Keys that occur in ``least`` contexts or more; summed by context first, so
    no key is gathered whole."""
    return (rows.select(*keys, "context").distinct().groupBy(*keys).agg(F.count("*").alias("contexts"))
            .filter(F.col("contexts") >= least).select(*keys))


def _unlike(sketches: Column, most: Column) -> Column:
    """Sketches of which no two are alike, up to ``most``; the others resemble one of them."""
    def alike(a: Column, b: Column) -> Column:
        return F.bit_count(a["low"].bitwiseXOR(b["low"])) + F.bit_count(a["high"].bitwiseXOR(b["high"])) <= ALIKE_BITS

    return F.aggregate(F.array_sort(sketches), F.array().cast("array<struct<low:bigint,high:bigint>>"),
                       lambda found, new: F.when((F.size(found) >= most) | F.exists(found, lambda old: alike(old, new)), found)
                       .otherwise(F.concat(found, F.array(new))))


def _in_unlike_documents(rows: DataFrame, keys: list[str], least: Column) -> DataFrame:
    """Keys that occur in ``least`` unlike documents or more. A key's documents are
    dealt into parts by their sketch, so that none is gathered whole."""
    sketch = F.struct("low", "high")
    parts = (rows.groupBy(*keys, F.pmod(F.xxhash64("low", "high"), F.lit(PARTS)).alias("part"))
             .agg(F.collect_set(sketch).alias("sketches")).withColumn("sketches", _unlike(F.col("sketches"), least)))
    return (parts.groupBy(*keys).agg(F.flatten(F.collect_list("sketches")).alias("sketches"))
            .filter(F.size(_unlike(F.col("sketches"), least)) >= least).select(*keys))


def boilerplate_lines(documents: DataFrame, least_documents: int = 6, depth: int = 3, least_words: int = 5,
                      fixed_share: float = 0.6, least_documents_short: int = 30) -> DataFrame:
    """``dropped_id`` of documents with boilerplate, and the numbers of those lines in ``dropped``.

    A line of at least ``least_words`` words goes if its template occurs in
    ``least_documents`` unlike documents and at least ``fixed_share`` of the
    template's words are fixed. A shorter line goes if it occurs, numbers aside, in
    ``least_documents_short`` unlike documents, with the same share of fixed words. Lines end at ``\\n`` and count from 0. Null texts
    and rows without ``doc_id`` have none; repeated rows count alike.
    """
    texts = documents.select("doc_id", "text")

    def leaves(batches):
        for batch in batches:
            for block in text_blocks(batch.column(1)):
                x = parsed_lines(block, depth, least_words)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x["leaf"].view(np.int64)), batch.column(0).take(pa.array(x["row"] + block.first)),
                     pa.array(x["line"].astype(np.int32)), pa.array(x["context"][x["row"]].view(np.int64)),
                     *(pa.array(half[x["row"]]) for half in x["sketch"].T),
                     pa.array(x["size"].astype(np.int32)), pa.array(x["numbers"].astype(np.int32))],
                    ["leaf", "doc_id", "line", "context", "low", "high", "words", "numbers"])

    every = stored(texts.filter("doc_id is not null and text is not null").mapInArrow(leaves, LINE), "lines")
    short = every.filter((F.col("words") < least_words) & (F.col("words") - F.col("numbers") >= fixed_share * F.col("words")))
    often = short.groupBy("leaf").agg(F.count("*").alias("n")).filter(F.col("n") >= least_documents_short)
    common = _in_unlike_documents(short.join(often, "leaf", "left_semi"), ["leaf"], F.lit(least_documents_short))
    lines = every.filter(F.col("words") >= least_words)
    busy = _recurring(lines, ["leaf"], least_documents)
    chosen = (lines.join(busy, "leaf", "left_semi").groupBy("doc_id").agg(F.collect_set("line").alias("lines"))
              .withColumnRenamed("doc_id", "found_id"))

    def words_of_lines(batches):
        for batch in batches:
            batch = batch.filter(pc.is_valid(batch.column(2)))
            wanted = batch.column(2).to_pylist()
            for block in text_blocks(batch.column(1)):
                x = parsed_lines(block, depth, least_words)
                sets = [set(w) for w in wanted[block.first:block.first + block.rows]]
                use = np.array([line in sets[row] for row, line in zip(x["row"].tolist(), x["line"].tolist())], bool)
                first, size, row = x["first"][use], x["size"][use], x["row"][use]
                inner = np.arange(int(size.sum())) - np.repeat(np.cumsum(size) - size, size)
                repeat = lambda values: pa.array(np.repeat(values, size))
                yield pa.RecordBatch.from_arrays(
                    [repeat(x["leaf"][use].view(np.int64)), pa.array(inner.astype(np.int32)),
                     pa.array(x["tokens"][np.repeat(first, size) + inner].view(np.int64)),
                     batch.column(0).take(repeat(row + block.first)), repeat(x["line"][use].astype(np.int32)),
                     repeat(x["context"][row].view(np.int64)),
                     # Only a line's first word carries the sketch.
                     *(pa.array(np.where(inner == 0, np.repeat(half[row], size), 0)) for half in x["sketch"].T)],
                    ["leaf", "place", "word", "doc_id", "line", "context", "low", "high"])

    # As in the last step, a plain left join: Spark then shuffles the texts once.
    words = (texts.join(chosen, F.col("doc_id") == F.col("found_id"), "left")
             .select("doc_id", "text", "lines").mapInArrow(words_of_lines, WORD))
    at = ["leaf", "place", "word"]
    fixed = _recurring(words, at, least_documents).withColumn("is_fixed", F.lit(True))
    part = F.when(F.col("is_fixed") & (F.col("word") != 1), F.col("word")).otherwise(F.lit(0).cast("long"))
    # A mean, so that repeated rows, whose words come several times, have the same shape.
    word_code = F.shiftrightunsigned(F.xxhash64("place", part), 28)
    shaped = (words.join(fixed, at, "left").groupBy("doc_id", "line", "leaf", "context")
              .agg(F.avg(word_code).alias("shape"),
                   F.avg((part != 0).cast("int")).alias("share"),
                   F.bit_or("low").alias("low"), F.bit_or("high").alias("high"))
              .filter(F.col("share") >= fixed_share))
    template = ["leaf", "shape"]
    long = shaped.join(_in_unlike_documents(shaped, template, F.lit(least_documents)), template, "left_semi")
    return (long.select("doc_id", "line").union(short.join(common, "leaf", "left_semi").select("doc_id", "line"))
            .groupBy("doc_id").agg(F.collect_set("line").alias("dropped")).withColumnRenamed("doc_id", "dropped_id"))


def drop_templates(documents: DataFrame, **limits) -> DataFrame:
    """The documents with all their columns, their ``text`` without boilerplate
    lines, and with ``n_lines`` (before) and ``n_dropped``.

    ``limits`` are those of :func:`boilerplate_lines`. A null text stays null and
    has no lines. Columns named like the two new ones are replaced.
    """
    every = F.split("text", "\n", -1)
    kept = F.filter(every, lambda line, i: ~F.array_contains("dropped", i))
    marked = documents.drop("dropped", "dropped_id").join(boilerplate_lines(documents, **limits), F.col("doc_id") == F.col("dropped_id"), "left")
    return (marked.withColumn("n_lines", F.when(F.col("text").isNull(), 0).otherwise(F.size(every)).cast("long"))
            .withColumn("n_dropped", F.when(F.col("dropped").isNull(), 0).otherwise(F.size("dropped")).cast("long"))
            .withColumn("text", F.when(F.col("dropped").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n")))
            .drop("dropped", "dropped_id"))
