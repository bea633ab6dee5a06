"""Language identification with error-correcting output codes.

Each language owns a codeword of bits. One binary classifier per bit, linear in
hashed byte trigrams, predicts that bit for a text, and the text gets the
language whose codeword has the least loss, each bit weighted by how reliably
it was predicted in training. A wrong bit or two leave the right codeword
nearest, and a text about as near to a second codeword is flagged ambiguous.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.llm.sampling import bounded_per_label
from ledgerspark.llm.words import Block, text_blocks

UNDETERMINED = "und"
BUCKETS = 4096
# Bytes as the trigrams see them: lower case, and a space for what is no letter.
_SEEN = np.full(256, 32, np.uint32)
_SEEN[0x61:0x7B] = np.arange(0x61, 0x7B)
_SEEN[0x41:0x5B] = np.arange(0x61, 0x7B)
_SEEN[0x80:] = np.arange(0x80, 0x100)
SCHEMA = "doc_id long, lang_pred string, score double, is_ambiguous boolean"


@dataclass
class LanguageCodes:
    languages: list[str]
    codewords: np.ndarray    # languages x bits, each 1 or -1
    weights: np.ndarray      # BUCKETS + 1 x bits
    reliability: np.ndarray  # bits


def trigram_features(block: Block) -> np.ndarray:
    """Square roots of each text's trigram shares, so that every row has length 1.

    A trigram stands for its middle byte; a space is assumed around each text.
    """
    padded = _SEEN[np.insert(block.data, block.offsets, 32)]
    grams = ((padded[:-2] | padded[1:-1] << 8 | padded[2:] << 16) * np.uint32(2654435761)) >> np.uint32(20)
    lengths = np.diff(block.offsets)
    rows = np.repeat(np.arange(block.rows), lengths)
    middle = np.arange(len(block.data)) + rows   # the first text's first byte is at 1 in padded
    counts = np.bincount(rows * BUCKETS + grams[middle], minlength=block.rows * BUCKETS)
    shares = counts.reshape(block.rows, BUCKETS).astype(np.float32)
    return np.sqrt(shares / np.maximum(lengths, 1)[:, None].astype(np.float32))


def codewords(n: int, seed: int = 7) -> np.ndarray:
    """``n`` codewords as far apart as a seeded search finds them.

    Up to six languages every way to split them in two is a bit; with more,
    32 random bits keep the smallest distance of 200 tries as large as can be.
    """
    if n <= 6:
        rows = [[1 if (split >> i) & 1 else -1 for i in range(n)] for split in range(1, 1 << (n - 1))]
        return np.array(rows or [[1] * n], np.float32).T
    rng, best, spread = np.random.default_rng(seed), None, -1
    for _ in range(200):
        code = rng.choice(np.array([-1, 1], np.float32), (n, 32))
        apart = min(int((code[a] != code[b]).sum()) for a, b in combinations(range(n), 2))
        if apart > spread:
            best, spread = code, apart
    return best


def with_snippets(texts: list[str], labels: list[int], seed: int = 11) -> tuple[list[str], list[int]]:
    """The texts and short cuts of each, so that short texts are learned too."""
    rng = np.random.default_rng(seed)
    out, of = list(texts), list(labels)
    for text, label in zip(texts, labels):
        words = text.split()
        for size in (2, 6, 25):
            if len(words) > size:
                at = int(rng.integers(0, len(words) - size))
                out.append(" ".join(words[at:at + size]))
                of.append(label)
    return out, of


def learn(labelled: DataFrame, per_language: int = 400, max_chars: int = 20_000) -> LanguageCodes | None:
    """Fit the bit classifiers on ``doc_id``, ``text`` and ``lang``.

    The fit uses at most ``per_language`` texts of each language, each of at
    most ``max_chars`` characters, which bounds what reaches Spark's driver.
    Rows without text or language are ignored; None if no row is left.
    """
    usable = (labelled.select("doc_id", "text", "lang")
              .filter(F.col("lang").isNotNull() & (F.length("text") > 0) & (F.length("text") <= max_chars)))
    rows = sorted((r.lang, r.doc_id or 0, r.text) for r in bounded_per_label(usable, "lang", "doc_id", per_language).collect())
    if not rows:
        return None
    languages = sorted({r[0] for r in rows})
    code = codewords(len(languages))
    texts, of = with_snippets([r[2] for r in rows], [languages.index(r[0]) for r in rows])
    gram = np.zeros((BUCKETS + 1, BUCKETS + 1), np.float32)
    target = np.zeros((BUCKETS + 1, code.shape[1]), np.float32)
    blocks = list(text_blocks(pa.array(texts, pa.string())))
    for block in blocks:
        x = np.column_stack([trigram_features(block), np.ones(block.rows, np.float32)])
        gram += x.T @ x
        target += x.T @ code[of[block.first:block.first + block.rows]]
    gram[np.diag_indices_from(gram)] += 0.3
    weights = np.linalg.solve(gram, target)
    agree = np.zeros(code.shape[1])
    for block in blocks:
        x = np.column_stack([trigram_features(block), np.ones(block.rows, np.float32)])
        agree += (np.sign(x @ weights) == code[of[block.first:block.first + block.rows]]).sum(axis=0)
    return LanguageCodes(languages, code, weights, np.clip(2 * agree / len(texts) - 1, 0.05, 1))


def decode(model: LanguageCodes, margins: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Nearest codeword, its probability, and whether a second one is about as near."""
    loss = np.log1p(np.exp(-4 * margins[:, None, :] * model.codewords[None])) @ model.reliability
    near = np.exp(loss.min(axis=1, keepdims=True) - loss)
    chance = near / near.sum(axis=1, keepdims=True)
    best = chance.argmax(axis=1)
    score = chance[np.arange(len(best)), best]
    return best, score, score < 0.6


def has_letter(text: str | None) -> bool:
    return any(c.isalpha() for c in text or "")


def identify(documents: DataFrame, model: LanguageCodes | None) -> DataFrame:
    """``doc_id``, ``lang_pred``, ``score`` (0 to 1) and ``is_ambiguous`` per document.

    Every whole text counts. A null text, or one without any letter, is
    ``und`` with score 0; so is every text when there was nothing to learn from.
    Repeated rows are kept; other columns are ignored.
    """
    letters = np.zeros(256, bool)
    letters[0x41:0x5B] = letters[0x61:0x7B] = True

    def run(batches):
        for batch in batches:
            texts = batch.column(1)
            named, scores = [UNDETERMINED] * len(texts), np.zeros(len(texts))
            unsure = np.ones(len(texts), bool)
            for block in text_blocks(texts) if model else ():
                margins = trigram_features(block) @ model.weights[:-1] + model.weights[-1]
                best, score, ambiguous = decode(model, margins)
                plain = np.concatenate([[0], np.cumsum(letters[block.data])])[block.offsets]
                for i in range(block.rows):
                    at = block.first + i
                    if plain[i + 1] > plain[i] or has_letter(texts[at].as_py()):
                        named[at], scores[at], unsure[at] = model.languages[best[i]], score[i], ambiguous[i]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(named, pa.string()), pa.array(scores), pa.array(unsure)],
                ["doc_id", "lang_pred", "score", "is_ambiguous"])

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, SCHEMA)
