"""Word and window hashes agree with words found by a regular expression."""

import re
import subprocess
import sys

import numpy as np
import pyarrow as pa

from ledgerspark.llm import words

TEXTS = ["Ab c  d\n", "", None, "x", "ab C", "\té \té ", "one two\x0bthree\x0cfour five one two three four five",
         "a" * 3000 + " b", "tail", "É é"]


def expected(text, fold):
    text = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "") if fold else text or ""
    return re.findall(r"[^\x20\x09-\x0D]+", text)


def same_classes(hashes, keys):
    """Equal hashes exactly where the keys are equal."""
    return len(set(hashes)) == len(set(keys)) == len(set(zip(hashes, keys)))


def test_words_match_a_regular_expression():
    for fold in (False, True):
        for size in (1, 20, 1 << 20):
            hashes, found, rows = [], [], 0
            for block in words.text_blocks(pa.array(TEXTS), size):
                got = words.split_words(block, words.WHITESPACE, fold)
                for i in range(block.rows):
                    want = expected(TEXTS[block.first + i], fold)
                    assert got.offsets[i + 1] - got.offsets[i] == len(want)
                    found += want
                hashes += got.hashes.tolist()
                rows += block.rows
            assert rows == len(TEXTS)
            assert same_classes(hashes, found)


def test_windows_stay_within_one_text():
    block = next(words.text_blocks(pa.array(TEXTS), 1 << 20))
    got = words.split_words(block, words.WHITESPACE)
    starts, hashes = words.window_hashes(got, 3)
    plain = [w for t in TEXTS for w in expected(t, False)]
    owner = got.owner()
    want = [i for i in range(len(plain) - 2) if owner[i] == owner[i + 2]]
    assert starts.tolist() == want
    assert same_classes(hashes.tolist(), [tuple(plain[i:i + 3]) for i in want])


def test_coverage_and_sums():
    flags = words.covered(np.array([1, 2, 6]), 2, 8)
    assert flags.tolist() == [False, True, True, True, False, False, True, True]
    assert words.per_row(flags, np.array([0, 2, 2, 8])).tolist() == [1, 0, 4]


def test_hashes_do_not_depend_on_slices(monkeypatch):
    text = " ".join(f"w{i % 37}" * (1 + i % 5) for i in range(900)) + " " + "long" * 300
    block = next(words.text_blocks(pa.array(["head", text, None, "tail of it"])))
    whole = words.split_words(block, words.WHITESPACE)
    windows = words.window_hashes(whole, 4)
    for size in (64, 257):
        monkeypatch.setattr(words, "SLICE", size)
        words.powers.cache_clear()
        cut = words.split_words(block, words.WHITESPACE)
        assert (cut.hashes == whole.hashes).all()
        assert all((a == b).all() for a, b in zip(words.window_hashes(cut, 4), windows))
    words.powers.cache_clear()


def test_a_very_long_text_needs_bounded_memory():
    code = ("import resource, pyarrow as pa\nfrom ledgerspark.llm import words\n"
            "text = pa.array(['lorem ipsum dolor amet ' * 2_900_000])\n"
            "for block in words.text_blocks(text):\n"
            "    words.window_hashes(words.split_words(block, words.WHITESPACE), 5)\n"
            "print(resource.getrusage(resource.RUSAGE_SELF).ru_maxrss)")
    peak = int(subprocess.run([sys.executable, "-c", code], capture_output=True, text=True, check=True).stdout)
    assert peak < 1_400_000   # KB, of which the text and its bytes take 200,000
