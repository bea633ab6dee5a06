"""Training-data jobs over a folder of tables.

Every job takes a session and the folder that holds ``documents``, ``labels``,
``benchmark`` or ``conversations`` as ``{name}.parquet``, runs one operator over
the whole table and returns its result, keyed by ``doc_id``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.llm import (alignment, chat, contamination, importance, jaccard, language, packing, periodic, ratings,
                             repeats, sequence_files, templates, warc)
from ledgerspark.llm.tokens import vocabulary_path
from ledgerspark.session import scratch_path, ship_package


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    ship_package(spark)
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def held_out() -> Column:
    """A quarter of all documents, which no language model learns from."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def grades(labels: DataFrame) -> DataFrame:
    """Ratings from labels: 0 for text of no quality, 1 for toxic text, 2 for good text."""
    grade = F.when(F.col("quality") == 0, 0).when(F.col("toxic") == 1, 1).when(F.col("quality") == 1, 2)
    return labels.select("doc_id", grade.alias("grade"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The predicted language of every document, and whether it was held out of training."""
    documents = table(spark, root, "documents")
    model = language.learn(documents.filter(~held_out()))
    return language.identify(documents, model).withColumn("held_out", held_out())


def document_quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Text statistics of every document and whether it resembles the trusted ones."""
    trusted = table(spark, root, "labels").filter("quality = 1 and coalesce(toxic, 0) = 0")
    return importance.assess(table(spark, root, "documents"), trusted)


def packed_documents(spark: SparkSession, root: str, tokenizer: str | None = None) -> DataFrame:
    """Where each piece of every document lies in the packed sequences."""
    pieces = packing.pack(table(spark, root, "documents"), vocabulary_path(tokenizer))
    return pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def linked_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share four fifths of their word shingles."""
    return jaccard.link_documents(table(spark, root, "documents"))


def rated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Expected grade of every document, learned from the labelled ones."""
    documents = table(spark, root, "documents")
    return ratings.rate(documents, ratings.learn(documents, grades(table(spark, root, "labels"))))


def documents_without_templates(spark: SparkSession, root: str) -> DataFrame:
    """Every document's text without lines of boilerplate."""
    return templates.drop_templates(table(spark, root, "documents").select("doc_id", "text"))


def benchmark_matches(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document repeats passages of the benchmark, and of which items."""
    found = contamination.find_matches(table(spark, root, "documents"), table(spark, root, "benchmark"))
    items = F.array_sort(F.array_distinct(F.filter("matches.item_id", lambda i: i.isNotNull())))
    return found.select("doc_id", "n_words", "n_hit", F.size(items).cast("long").alias("n_items"),
                        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document repeat an earlier passage, and a digest of the rest."""
    found = repeats.remove_repeats(table(spark, root, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def document_token_files(spark: SparkSession, root: str, tokenizer: str | None = None, folder: str | None = None) -> DataFrame:
    """Write all documents' token ids to sequence files; what they hold, read back."""
    folder = folder or scratch_path(spark, "sequences")
    sequence_files.write_sequences(table(spark, root, "documents"), folder, vocabulary_path(tokenizer))
    return sequence_files.read_documents(spark, folder)


def periodic_runs(documents: DataFrame) -> DataFrame:
    """How often each document repeats itself with a fixed period, its run of the most
    periods, and digests of all runs and of the text with each run cut to one period."""
    found = periodic.collapse_runs(documents)
    # Runs come by first word and period, so the first of equal exponents stays.
    best = F.expr("aggregate(runs, element_at(runs, 1), (a, r) -> IF(r.length * a.period > a.length * r.period, r, a))")
    listed = F.expr("array_join(transform(runs, r -> concat(r.start, ',', r.length, ',', r.period, '\n')), '')")
    return found.withColumn("best", F.when(F.size("runs") > 0, best)).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"), F.sha2(listed, 256).alias("runs_sha256"),
        F.sha2("collapsed_text", 256).alias("collapsed_sha256"))


def page_archives(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Archive all pages; what the archives hold, read back."""
    folder = folder or scratch_path(spark, "archives")
    warc.write_archives(table(spark, root, "pages"), folder)
    return warc.read_archives(spark, folder, with_payload=False).drop("payload")


def aligned_tokens(spark: SparkSession, root: str, byte_level: str | None = None, pieces: str | None = None) -> DataFrame:
    """How two vocabularies' tokens align in every document, and how common the aligned pairs are."""
    aligned = alignment.align_tokens(table(spark, root, "documents"), vocabulary_path(byte_level, "byte_bpe_50k.json"),
                                     vocabulary_path(pieces, "piece_bpe_32k.model"))
    digest = F.when(F.col("n_a") == 0, "").otherwise(F.sha2("groups", 256))
    return alignment.score_links(aligned.withColumn("groups_sha256", digest).drop("groups"))
