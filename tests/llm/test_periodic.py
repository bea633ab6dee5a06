"""Periodic runs against a search through every period. All texts are made up for the tests."""

import random
import re

from ledgerspark.llm import periodic

SCHEMA = "doc_id long, text string, runs int, period string"


def brute_force(words, least_words=24, least_periods=3):
    runs = []
    for q in range(1, len(words) // least_periods + 1):
        start = 0
        while start + q < len(words):
            end = start + q
            while end < len(words) and words[end] == words[end - q]:
                end += 1
            inside = any(s <= start and end <= s + n and q % p == 0 for s, n, p in runs)
            if end - start >= max(least_words, least_periods * q) and not inside:
                runs.append((start, end - start, q))
            start = end - q + 1
    return sorted(runs, key=lambda r: (r[0], r[2]))


def texts():
    rng = random.Random(4)
    some = ["", None, " \n ", "one", "a " * 23, "a " * 24, "a " * 500, "a b c " * 8 + "a b", "é\tü\n" * 30,
            " ".join(map(str, range(900))), " ".join([*map(str, range(100))] * 3), " ".join([*map(str, range(101))] * 3)[:-1]]
    for _ in range(60):
        words = []
        while len(words) < 150:
            root = rng.choices("abc", k=rng.randint(1, 12))
            words += (root * rng.randint(1, 9))[:rng.randint(1, 70)]
        some.append(" ".join(words))
    return some


def test_runs_equal_a_search_through_all_periods(spark):
    rows = [(i, t, 1, "x") for i, t in enumerate(texts())]
    found = {r.doc_id: r for r in periodic.collapse_runs(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()}
    assert len(found) == len(rows)
    total = 0
    for i, text, *_ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = brute_force(words)
        gone = {at for s, n, q in runs for at in range(s + q, s + n)}
        assert [tuple(r) for r in found[i].runs] == runs, text
        assert found[i].collapsed_text == " ".join(w for at, w in enumerate(words) if at not in gone)
        total += len(runs)
    assert total > 100


def test_odd_rows_and_empty_tables(spark):
    row = (None, "to be " * 20, None, None)
    kept = periodic.collapse_runs(spark.createDataFrame([row, row, (1, None, 1, None)], SCHEMA)).collect()
    assert sorted(r.collapsed_text for r in kept) == ["", "to be", "to be"]
    assert periodic.collapse_runs(spark.createDataFrame([], SCHEMA)).count() == 0
