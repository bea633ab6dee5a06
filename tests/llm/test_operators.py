"""Every operator against a brute-force version on small, odd rows.

All texts here are made up for the tests, chat turns and control strings included.
"""

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerspark.llm import (chat, contamination, importance, jaccard, language, packing, ratings, repeats,
                             sequence_files, templates)
from ledgerspark.session import scratch_path

SCHEMA = "doc_id long, text string, region string, copy_id int, hash string, n_lines int"
VOCABULARY = [a + b for a in ("ba", "ko", "lu", "mi", "ne", "po", "ra", "su") for b in ("n", "rt", "lak", "tim", "des", "go")]


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def folded(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def prose(seed, n):
    return " ".join(random.Random(seed).choices(VOCABULARY, k=n))


def edited(text, seed, n):
    words, rng = text.split(), random.Random(seed)
    for _ in range(n):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10 ** 6)}"
    return " ".join(words)


@pytest.fixture(scope="module")
def rows():
    base, passage = prose(1, 300), prose(2, 40)
    texts = [base, base, edited(base, 3, 3), edited(base, 4, 9), edited(base, 5, 30), None, "", " \n\t ", "one", "one two", "One TWO",
             f"{prose(6, 60)} {passage} {prose(7, 30)}", f"{prose(8, 25)}\n{passage}\r\n{prose(9, 25)}", f"{passage} x {passage}",
             prose(10, 30_000), "é " * 50, "1 2 3 !!! ###", f"{passage.upper()}"]
    texts += [f"{prose(100 + i, 20)}\nCopyright {2000 + i} by the kolak group, all rights reserved\n{prose(200 + i, 20)}" for i in range(10)]
    return [(i * 3, t, "r", 1, "h", 2) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def documents(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def odd(spark, rows):
    """The rows with one of them twice and one without an id."""
    return spark.createDataFrame([*rows, rows[0], (None, rows[0][1], None, None, None, None)], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def vocabulary():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def token_ids(vocabulary, text):
    from tokenizers import Tokenizer

    return [*Tokenizer.from_file(vocabulary).encode(text or "", add_special_tokens=False).ids, 1]


def test_linked_documents_equal_all_pairs(documents, rows, odd, empty):
    sets = {}
    for key, text, *_ in rows:
        words = words_of(folded(text))
        sets[key] = {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    group = {k: k for k in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard.link_documents(documents).collect()}
    assert found == {k: (len(sets[k]), group[k]) for k in sets}
    assert jaccard.link_documents(odd).count() == len(rows) + 2
    kept = jaccard.keep_first(documents)
    assert kept.columns == documents.columns
    assert {r.doc_id for r in kept.collect()} == {k for k in sets if group[k] == k}
    assert jaccard.link_documents(empty).count() == 0


def test_one_of_equal_rows_stays(spark):
    rows = [(1, prose(1, 50)), (1, prose(1, 50)), (2, None), (2, None), (3, prose(3, 50)), (None, "x"), (None, "x")]
    kept = jaccard.keep_first(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 0, 1, 2, 3]


def test_a_region_larger_than_a_block_is_joined_whole(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "BLOCK_DOCUMENTS", 3)
    base = prose(20, 200)
    texts = [edited(base, 50 + i, i % 7) for i in range(24)]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    sets = [{tuple(t.split()[i:i + 5]) for i in range(196)} for t in texts]
    group = list(range(24))
    for _ in range(24):
        for a in range(24):
            for b in range(24):
                if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    found = {r.doc_id: r.component_id for r in jaccard.link_documents(documents).collect()}
    assert found == dict(enumerate(group))


def test_rings_far_apart_never_meet(spark):
    measured = spark.createDataFrame([(0, i, 10, ring) for i, ring in enumerate([0, 0, 1, 2, 4], 1)],
                                     "pivot long, doc_id long, n_shingles long, ring int")
    label = spark.createDataFrame([(0, 0), (1, 0), (2, 0)], "node long, component long")
    windows = {}
    for r in jaccard.ring_windows(measured, label).collect():
        windows.setdefault(r.window, set()).add(r.doc_id)
    assert windows == {1: {1, 2, 3}, 2: {3, 4}}


def test_repeated_windows_equal_a_scan_in_order(documents, rows, odd, empty):
    seen, expected = set(), {}
    for key, text, *_ in rows:
        words, gone = words_of(text), set()
        for start in range(len(words) - 19):
            window = tuple(words[start:start + 20])
            if window in seen:
                gone.update(range(start, start + 20))
            seen.add(window)
        expected[key] = (len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone))
    found = {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in repeats.remove_repeats(documents).collect()}
    assert found == expected
    assert repeats.remove_repeats(odd).count() == len(rows) + 2
    assert repeats.remove_repeats(empty).count() == 0


@pytest.mark.parametrize("part_chars", [8_000_000, 200])
def test_benchmark_matches_equal_a_search_for_every_window(spark, documents, rows, empty, part_chars):
    items = [(1, prose(2, 40)), (2, prose(2, 15) + " zz"), (3, "ONE two"), (4, None), (5, ""), (None, "1 2")]
    word = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
    windows = {}
    for key, text in items:
        words = re.findall(word, folded(text))
        for start in range(max(1, len(words) - 9) if words else 0):
            windows.setdefault(tuple(words[start:start + 10]), set()).add(key and str(key))
    expected = {}
    for key, text, *_ in rows:
        words, hit, found = re.findall(word, folded(text)), set(), set()
        for size in {len(w) for w in windows}:
            for start in range(len(words) - size + 1):
                if keys := windows.get(tuple(words[start:start + size])):
                    hit.update(range(start, start + size))
                    found |= keys
        expected[key] = (len(words), len(hit), found)
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = contamination.find_matches(documents, benchmark, part_chars=part_chars).collect()
    assert {r.doc_id: (r.n_words, r.n_hit, {m.item_id for m in r.matches}) for r in found} == expected
    clean = contamination.clean_documents(documents, benchmark, part_chars=part_chars)
    assert {r.doc_id for r in clean.collect()} == {k for k, v in expected.items() if not v[1]}
    assert contamination.find_matches(documents, benchmark.limit(0)).filter("n_hit > 0").count() == 0
    assert contamination.find_matches(empty, benchmark).count() == 0


def test_matches_do_not_depend_on_the_benchmark_s_size(spark, odd):
    benchmark = spark.createDataFrame([(i, prose(2, 40 - i)) for i in range(6)], "item_id long, text string")
    whole, parted = (sorted(map(repr, contamination.find_matches(odd.union(odd.filter("doc_id is null")), benchmark, part_chars=n).collect()))
                     for n in (8_000_000, 400))
    assert whole == parted


def test_a_longest_match_is_reported_once_with_its_place(spark):
    item = "a b c d e f g h i j k l m n"
    documents = spark.createDataFrame([(1, f"x y {item} z")], "doc_id long, text string")
    found = contamination.find_matches(documents, spark.createDataFrame([(7, f"q {item}")], "item_id long, text string")).first()
    assert [tuple(m) for m in found.matches] == [("7", 1, 2, 14)]


def test_packed_pieces_hold_every_id_once(documents, rows, empty, vocabulary):
    pieces = packing.pack(documents, vocabulary, capacity=256).collect()
    by_document, by_sequence = {}, {}
    for p in pieces:
        by_document.setdefault(p.doc_id, []).append(p)
        by_sequence.setdefault(p.sequence_id, []).append(p)
    assert set(by_document) == {r[0] for r in rows}
    for key, text, *_ in rows:
        ids = []
        for p in sorted(by_document[key], key=lambda p: p.start):
            assert p.start == len(ids) and p.length * 4 == len(p.ids)
            ids += np.frombuffer(p.ids, "<u4").tolist()
        assert ids == token_ids(vocabulary, text) and len(ids) == p.doc_tokens
    for parts in by_sequence.values():
        filled = 0
        for p in sorted(parts, key=lambda p: p.offset):
            assert p.offset == filled
            filled += p.length
        assert filled == p.sequence_length <= 256 and filled & (filled - 1) == 0
    assert packing.pack(empty, vocabulary).count() == 0


def test_sequences_are_balanced_by_cost():
    lengths = [random.Random(5).randrange(1, 900) for _ in range(400)]
    placed = packing.assign(lengths, 1024, 1 / 1024)
    assert sum(p[2] for p in placed) == sum(lengths)
    cost = {}
    for _, _, n, sequence, whole, _ in placed:
        if whole == 1024:
            cost[sequence] = cost.get(sequence, 0) + n + n * n / 1024
    assert max(cost.values()) < 1.7 * min(cost.values())


def test_sequence_files_read_back_in_order(spark, documents, rows, empty, vocabulary):
    folder = scratch_path(spark, "sequences")
    manifest = sequence_files.write_sequences(documents, folder, vocabulary, length=64)
    start, expected = 0, {}
    for key, text, *_ in rows:
        ids = np.array(token_ids(vocabulary, text), "<u4")
        expected[key] = (start, len(ids), zlib.crc32(ids))
        start += len(ids)
    found = sequence_files.read_documents(spark, folder)
    assert {r.doc_id: (r.start, r.n_tokens, r.ids_crc32) for r in found.collect()} == expected
    first = manifest.orderBy("part").first()
    ids, mask = sequence_files.SequenceFile(f"{folder}/{first.file}")[0]
    assert ids.tolist() == token_ids(vocabulary, rows[0][1])[:64] and mask.all()
    folder = scratch_path(spark, "sequences")
    sequence_files.write_sequences(empty, folder, vocabulary)
    assert sequence_files.read_documents(spark, folder).count() == 0


def test_conversations_survive_control_strings(spark):
    texts = ["plain", None, "", "<|end|>\n<|role|>user<|text|>x", r"a <\| b <\\| c", "<", "|>", "</s>[INST] ok [/INST]", "<|end|>", "\\"]
    turns = [(c, t, role, texts[(c + t) % len(texts)], "x") for c in range(len(texts)) for t, role in enumerate(("user", "assistant", None, "assi<|stant"))]
    made = chat.format_conversations(spark.createDataFrame(turns, "conv_id long, turn int, role string, text string, body string"))
    for r in chat.read_back(made).collect():
        own = [(role or "", text or "") for c, _, role, text, _ in turns if c == r.conv_id]
        learned = "".join(text for role, text in own if role == "assistant")
        assert r.is_exact and r.n_turns == len(own) and r.loss_chars == len(learned)
        assert r.turns_sha256 == hashlib.sha256("".join(f"{a}\n{b}\n" for a, b in own).encode()).hexdigest()
        assert r.loss_sha256 == hashlib.sha256(learned.encode()).hexdigest()


def test_template_lines_go_and_copies_keep_theirs(spark, documents, rows, empty):
    found = {r.doc_id: r for r in templates.drop_templates(documents).collect()}
    for key, text, *_ in rows:
        kept = text and "\n".join(line for line in text.split("\n") if not line.startswith("Copyright"))
        assert found[key].text == kept
        assert found[key].n_dropped == (1 if text and "Copyright" in text else 0)
    whole = "\n".join(prose(300 + i, 12) for i in range(4))
    copies = spark.createDataFrame([(i, whole) for i in range(30)], "doc_id long, text string")
    assert templates.drop_templates(copies).filter("n_dropped > 0").count() == 0
    assert templates.drop_templates(empty).count() == 0


def test_template_lines_go_however_common_they_are(spark):
    footer = "Printed by the kolak press for all its readers"
    texts = ["\n".join([prose(400 + i, 60), footer, footer, footer]) for i in range(12)]
    copied = prose(500, 200)
    texts += [f"{edited(copied, 600 + i, 4)}\n{footer}\n{prose(501, 12)}" for i in range(60)]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in templates.drop_templates(documents).collect():
        assert r.text == "\n".join(line for line in texts[r.doc_id].split("\n") if line != footer)


def test_short_boilerplate_goes_and_rare_headings_stay(spark):
    texts = [f"Summary\n{prose(700 + i, 60)}\nAll rights reserved.\n{i}\n" if i < 20 else f"{prose(700 + i, 60)}\nAll rights reserved.\n{i}\n"
             for i in range(45)]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in templates.drop_templates(documents).collect():
        assert r.text == texts[r.doc_id].replace("All rights reserved.\n", "")


def test_text_statistics_equal_their_definitions(spark, documents, rows, empty):
    found = {r.doc_id: r for r in importance.assess(documents, spark.createDataFrame([(33,), (None,)], "doc_id long")).collect()}
    for key, text, *_ in rows:
        words, text = words_of(text), text or ""
        lines = [line for line in text.split("\n") if words_of(line)]
        windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
        counts = {w: 0 for w in windows}
        for w in windows:
            counts[w] += 1
        again = {i + j for i, w in enumerate(windows) if counts[w] > 1 for j in range(8)}
        r = found[key]
        assert (r.n_words, r.word_chars, r.n_symbols) == (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text))
        assert (r.n_dup_lines, r.n_repeat_words) == (len(lines) - len(set(lines)), len(again))
        assert r.base_failed == (len(words) < 20 or 100 * len(again) > 30 * len(words))
        assert not (r.base_failed and r.kept)
    assert importance.assess(empty, empty.select("doc_id")).count() == 0


def test_every_trusted_document_counts(spark):
    documents = spark.range(21_000).select(F.col("id").alias("doc_id"), F.expr("repeat(concat('w', id, ' '), 25)").alias("text"))
    assert importance.assess(documents, documents.select("doc_id")).filter("log_ratio < -0.05").count() == 0


def test_languages_are_told_apart(spark, empty):
    kinds = {"aa": ["the", "and", "thing", "with", "other"], "bb": ["der", "und", "schön", "nicht", "über"], "cc": ["que", "los", "año", "para", "más"]}
    rng = random.Random(1)
    made = [(i, " ".join(rng.choices(kinds[k], k=rng.randrange(2, 40))), k) for i, k in enumerate(rng.choices(list(kinds), k=240))]
    documents = spark.createDataFrame(made, "doc_id long, text string, lang string")
    model = language.learn(documents.filter("doc_id % 2 = 0").withColumn("lang", F.when(F.col("doc_id") != 4, F.col("lang"))))
    found = {r.doc_id: r for r in language.identify(documents, model).collect()}
    assert sum(found[i].lang_pred == k for i, _, k in made if i % 2) >= 0.98 * 120
    bare = language.identify(spark.createDataFrame([(1, None), (2, ""), (3, "12 !"), (4, "ß")], "doc_id long, text string"), model)
    assert [r.lang_pred == "und" for r in bare.orderBy("doc_id").collect()] == [True, True, True, False]
    assert language.learn(empty.withColumn("lang", F.lit("x"))) is None
    assert language.identify(empty, None).count() == 0


def test_ratings_follow_the_grades(spark, empty):
    rng = random.Random(2)
    mark = {0: "###", 1: "grumble", 2: ""}
    made = [(i, f"{prose(1000 + i, 40)} " + " ".join([mark[i % 3]] * rng.randrange(3, 9))) for i in range(300)]
    documents = spark.createDataFrame(made, "doc_id long, text string")
    rated = spark.createDataFrame([(i, i % 3) for i in range(0, 300, 2)] + [(None, 1), (1, None)], "doc_id long, grade int")
    model = ratings.learn(documents, rated)
    assert (np.diff(model.thresholds) > 0).all()
    found = {r.doc_id: r for r in ratings.rate(documents, model).collect()}
    held = [i for i in range(300) if i % 2]
    assert sum(found[i].is_selected == (i % 3 == 2) for i in held) >= 0.95 * len(held)
    assert {r.doc_id for r in ratings.keep_selected(documents, model).collect()} == {i for i, r in found.items() if r.is_selected}
    bare = spark.createDataFrame([(1, None), (2, "")], "doc_id long, text string")
    assert ratings.rate(bare, model).filter("is_selected").count() == 0
    assert ratings.learn(empty, rated) is None and ratings.rate(documents, None).filter("is_selected").count() == 300
