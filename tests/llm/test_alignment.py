"""Alignment of two vocabularies against whole-text tokenization. All texts are made up for the tests."""

import os
import random
from collections import Counter, defaultdict

import pytest

from ledgerspark.llm import alignment

SCHEMA = "doc_id long, text string, pairs int, row string"
SIGNS = ["a", "word", "The", "running", "12", "'s", "don't", "é", "ß", "日本", "テ", "🙂", "<0x0A>", "</s>", "<|endoftext|>", ".", "!?", "▁",
         " ", "  ", "   ", "\n", "\t", "\r\n", " ", "　", " ", "\x00", "\x1c", "\x85"]


@pytest.fixture(scope="module")
def files():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def texts():
    rng = random.Random(3)
    some = [None, "", " ", "x", "x ", "x  ", " x", "\n", "a ▁b", "word " * 400, "nospace" * 300]
    return some + ["".join(rng.choices(SIGNS, weights=[3] * 18 + [9] + [1] * 11, k=rng.randint(1, 40))) for _ in range(1500)]


def spans(parts):
    ends, at = [], 0
    for part in parts:
        ends.append((at, at + len(part)))
        at += len(part)
    return ends


def brute_force(text, a, b):
    """``(ids a, ids b, links, groups)`` from both libraries' tokens of the whole text."""
    whole = (" " + text).encode()
    found = a.encode(" " + text, add_special_tokens=False)
    signs = alignment.byte_of_sign()
    ids_a, ids_b = found.ids, b.encode(text)
    parts_a = [bytes(signs[s] for s in token) for token in found.tokens]
    parts_b = [bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode() for i in ids_b for p in [b.id_to_piece(i)]]
    if not text or b"".join(parts_a) != whole or b"".join(parts_b) != whole:
        return [], [], [], ""
    at_a, at_b = spans(parts_a), spans(parts_b)
    links = [(x, y) for x, (s, e) in zip(ids_a, at_a) for y, (t, f) in zip(ids_b, at_b) if s < f and t < e]
    shared, groups, start = sorted({e for _, e in at_a} & {e for _, e in at_b}), [], 0
    for end in shared:
        groups.append("|".join(",".join(str(i) for i, (s, e) in zip(ids, at) if start <= s and e <= end)
                               for ids, at in ((ids_a, at_a), (ids_b, at_b))))
        start = end
    return ids_a, ids_b, links, ";".join(groups)


@pytest.mark.parametrize("frequent", [1 << 19, 40])
def test_alignment_equals_that_of_whole_texts(spark, files, frequent):
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    a, b = Tokenizer.from_file(files[0]), SentencePieceProcessor(model_file=files[1])
    a.encode_special_tokens = True
    wanted = {i: brute_force(t or "", a, b) for i, t in enumerate(texts())}
    counts, best = Counter(p for w in wanted.values() for p in set(w[2])), defaultdict(int)
    for (first, _), n in counts.items():
        best[first] = max(best[first], n)
    rows = spark.createDataFrame([(i, t, 1, "x") for i, t in enumerate(texts())], SCHEMA).repartition(3)
    found = alignment.score_links(alignment.align_tokens(rows, *files), frequent).collect()
    assert len(found) == len(wanted)
    for r in found:
        ids_a, ids_b, links, groups = wanted[r.doc_id]
        assert (r.n_a, r.n_b, r.n_links, r.groups) == (len(ids_a), len(ids_b), len(links), groups), repr(texts()[r.doc_id])
        assert r.n_groups == (groups.count(";") + 1 if groups else 0)
        assert r.count_sum == sum(counts[p] for p in links)
        assert r.n_best == sum(counts[p] == best[p[0]] for p in links)


def test_odd_rows_and_empty_tables(spark, files):
    row = (None, "one two", None, None)
    found = alignment.score_links(alignment.align_tokens(spark.createDataFrame([row, row, (1, None, 1, "x")], SCHEMA), *files))
    assert sorted((r.n_links, r.count_sum) for r in found.collect()) == [(0, 0), (2, 4), (2, 4)]
    assert alignment.score_links(alignment.align_tokens(spark.createDataFrame([], SCHEMA), *files)).count() == 0


def test_forgetting_segments_changes_nothing(files, monkeypatch):
    import pyarrow as pa
    from ledgerspark.llm.words import text_blocks

    monkeypatch.setattr(alignment, "KEPT", 50)
    small, large = alignment.Aligner(*files), alignment.aligner(*files)
    column = pa.array([" " + (t or "") for t in texts()])
    for block in text_blocks(column, 500):
        assert all(x.equals(y) for x, y in zip(small.align(block), large.align(block)))
