"""Chat formatting that provably reads back as the turns it was made from.

A turn is written as ``<|role|>`` role ``<|text|>`` text ``<|end|>`` and a line
break. :func:`parsed_turns` is the grammar's deterministic parser. Each turn is
first written as it is and parsed again; where that doesn't return the same
turn, because its text holds the grammar's own marks, its content is escaped:
``<|`` becomes ``<\\|``, and each ``<\\..|`` gets one backslash more, which the
parser takes away. Everything runs as Spark SQL expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROLE, TEXT, END = "<|role|>", "<|text|>", "<|end|>\n"


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\\\|", "<$1|")


def rendered(role: Column, text: Column) -> Column:
    return F.concat(F.lit(ROLE), role, F.lit(TEXT), text, F.lit(END))


def parsed_turns(formatted: Column) -> Column:
    """The turns of a formatted text: an array of ``role`` and ``text``."""
    pieces = F.split(formatted, r"<\|end\|>\n", -1)

    def turn(piece: Column) -> Column:
        head = F.substring_index(piece, TEXT, 1)
        return F.struct(unescaped(F.substr(head, F.lit(len(ROLE) + 1))).alias("role"),
                        unescaped(F.substr(piece, F.length(head) + len(TEXT) + 1)).alias("text"))

    return F.transform(F.slice(pieces, F.lit(1), F.size(pieces) - 1), turn)


def masked_text(formatted: Column, spans: Column) -> Column:
    """The text under the loss mask, unescaped and joined with nothing between."""
    return F.array_join(F.transform(spans, lambda s: unescaped(F.substr(formatted, s["start"] + 1, s["length"]))), "")


def format_conversations(turns: DataFrame, learned_role: str = "assistant") -> DataFrame:
    """One row per conversation: ``conv_id``, ``formatted``, ``loss_spans`` and ``is_exact``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; rows are ordered by
    ``turn``, ties by role and text, null first; null roles and texts are empty,
    and repeated rows are turns of their own. ``loss_spans`` holds ``start`` (from
    0) and ``length``, in characters of ``formatted``, of each text of
    ``learned_role``. ``is_exact`` tells that the whole formatted text was parsed
    again and returned the source's turns. Other columns are ignored.
    """
    source = turns.select("conv_id", "turn", F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"),
                          F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    again = parsed_turns(rendered(F.col("role"), F.col("text")))
    same = (F.size(again) == 1) & (again[0]["role"] == F.col("role")) & (again[0]["text"] == F.col("text"))
    written = (source.withColumn("same", same)
               .withColumn("role_out", F.when(F.col("same"), F.col("role")).otherwise(escaped(F.col("role"))))
               .withColumn("text_out", F.when(F.col("same"), F.col("text")).otherwise(escaped(F.col("text"))))
               .withColumn("body", rendered(F.col("role_out"), F.col("text_out"))))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    placed = (written.withColumn("place", F.row_number().over(order))
              .withColumn("start", F.sum(F.length("body")).over(order.rowsBetween(Window.unboundedPreceding, 0))
                          - F.length("text_out") - len(END)))
    span = F.when(F.col("role") == learned_role,
                  F.struct("place", F.col("start").cast("int").alias("start"), F.length("text_out").alias("length")))
    rows = placed.groupBy("conv_id").agg(
        F.array_sort(F.collect_list(F.struct("place", "body", "role", "text"))).alias("turns"),
        F.array_sort(F.collect_list(span)).alias("spans"))
    return (rows.select("conv_id", F.array_join("turns.body", "").alias("formatted"),
                        F.transform("spans", lambda s: F.struct(s["start"].alias("start"), s["length"].alias("length")))
                        .alias("loss_spans"),
                        F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))
                        .alias("turns"))
            .select("conv_id", "formatted", "loss_spans", (parsed_turns(F.col("formatted")) == F.col("turns")).alias("is_exact")))


def read_back(formatted: DataFrame) -> DataFrame:
    """Figures of each formatted conversation, taken from its output alone:
    number of turns, digest of the turns, length and digest of the text under the
    loss mask, and length of the whole."""
    turns = parsed_turns(F.col("formatted"))
    plain = F.array_join(F.transform(turns, lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learned = masked_text(F.col("formatted"), F.col("loss_spans"))
    return formatted.select(
        "conv_id", F.size(turns).cast("long").alias("n_turns"), F.sha2(plain, 256).alias("turns_sha256"),
        F.length(learned).cast("long").alias("loss_chars"), F.sha2(learned, 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"), "is_exact")
