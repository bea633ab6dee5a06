"""From raw documents to packed training sequences, in five stages.

Each stage takes a session, the documents its predecessor kept and the folder
of tables, and returns documents with the same columns; the last returns
pieces of packed sequences. Documents need ``doc_id`` and ``text`` and may have any other
columns. Null and empty texts have no words: no stage but the first drops them, and
the last gives each a piece with its end id. :func:`run` stores the result of each stage in the
cluster's shared folder, so that a lost executor never sets a run back further
than its stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.llm import contamination, jaccard, packing, ratings, templates
from ledgerspark.llm.components import stored
from ledgerspark.llm.jobs import grades, table
from ledgerspark.llm.tokens import vocabulary_path


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are probably of the best grade."""
    return ratings.keep_selected(docs, ratings.learn(docs, grades(table(spark, sf_dir, "labels"))))


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Lines that recur across unlike documents go; the documents stay."""
    # The other columns travel as one, so that none clashes with those of the operator.
    packed = docs.select("doc_id", "text", F.struct(F.lit(1).alias("_"), *docs.drop("doc_id", "text").columns).alias("others"))
    cleaned = templates.drop_templates(packed).select("doc_id", "text", "others.*")
    if "n_chars" in docs.columns:
        cleaned = cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cleaned.select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies stays."""
    return jaccard.keep_first(docs)


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold a passage of the benchmark go."""
    return contamination.clean_documents(docs, table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The remaining documents as pieces of training sequences."""
    return packing.pack(docs, vocabulary_path(None))


STAGES = [
    ("quality classifier", keep_good),
    ("line dedup", drop_boilerplate),
    ("near-duplicate join", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_texts),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    docs = table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), "stage")
    return docs
