"""Periodic runs against a plain search, on made-up sequences of words."""

import random

import numpy as np
import pytest

from frostline.llm import runs


def plain_runs(words, least):
    """Runs by comparing every period; a run's period is the smallest that fits."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        begin = 0
        while begin + period < len(words):
            end = begin
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end > begin and end - begin + period >= max(least, 2 * period):
                found.setdefault((begin, end - begin + period), period)
            begin = end + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def sequences(count):
    rng = random.Random(8)
    for k in range(count):
        letters = [rng.randrange(rng.choice([1, 2, 3, 9])) for _ in range(rng.randint(0, 60))]
        if k % 3 == 0 and letters:
            begin = rng.randrange(len(letters))
            period = rng.randint(1, max(1, (len(letters) - begin) // 2))
            letters[begin:] = [letters[begin + k % period] for k in range(len(letters) - begin)]
        yield letters, rng.choice([2, 5, 12])


def test_runs_match_a_plain_search():
    for letters, least in sequences(800):
        found = sorted(map(tuple, runs.find_runs(np.array(letters, np.int64), least).tolist()))
        assert found == plain_runs(letters, least), letters


def test_lyndon_lengths_match_their_definition():
    for letters, _ in sequences(300):
        want = []
        for begin in range(len(letters)):
            end = begin + 1
            while end < len(letters) and letters[end:] > letters[begin:]:
                end += 1
            want.append(end - begin)
        assert runs.lyndon_lengths(np.array(letters, np.int64)).tolist() == want


def test_documents_lose_what_runs_repeat(spark):
    song = "one two three four " * 5
    texts = [None, "", " \t\n", "word " * 20, "before " + song + "after", "no word of this text comes back to it twice over here", song]
    rows = [(k, text, "extra", 1) for k, text in enumerate(texts)] + [(None, "word " * 20, None, None), (3, "word " * 20, "extra", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start string, period int")
    got = runs.collapse_runs(docs).collect()
    assert len(got) == len(rows)
    shown = {(r.doc_id, r.n_runs, r.start, r.length, r.period, r.exponent_milli, r.collapsed) for r in got}
    assert shown == {
        (0, 0, None, None, None, None, ""),
        (1, 0, None, None, None, None, ""),
        (2, 0, None, None, None, None, ""),
        (3, 1, 0, 20, 1, 20_000, "word"),
        (4, 1, 1, 20, 4, 5_000, "before one two three four after"),
        (5, 0, None, None, None, None, texts[5]),
        (6, 1, 0, 20, 4, 5_000, "one two three four"),
        (None, 1, 0, 20, 1, 20_000, "word"),
    }
    assert runs.collapse_runs(docs.limit(0)).collect() == []


def test_long_texts_of_few_words_are_quick():
    rng = np.random.default_rng(2)
    assert runs.find_runs(np.zeros(100_000, np.int64)).tolist() == [[0, 100_000, 1]]
    assert len(runs.find_runs(rng.integers(0, 2, 50_000))) > 100


@pytest.mark.parametrize("width", [2, 6])
def test_passages_cover_all_repeats(width):
    for letters, _ in sequences(100):
        covered = set()
        rows = [tuple(letters[k : k + width]) for k in range(len(letters) - width + 1)]
        for k, row in enumerate(rows):
            if rows.count(row) > 1:
                covered.update(range(k, k + width))
        passages = runs.repeating_passages(np.array(letters, np.int64), width)
        assert {k for begin, end in passages for k in range(begin, end)} == covered
