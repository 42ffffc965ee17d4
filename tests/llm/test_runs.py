"""Periodic runs against a word-by-word search."""

from __future__ import annotations

import random

import numpy as np
from corpora import documents

from panelcast.llm import runs


def search(words, min_words, min_periods):
    """(start, period, length) of every run, by comparing each word with the one a period later."""
    found = {}
    for p in range(1, len(words) // min_periods + 1):
        i = 0
        while i + p < len(words):
            j = i
            while j + p < len(words) and words[j] == words[j + p]:
                j += 1
            if j > i and j - i + p >= max(min_words, min_periods * p):
                found.setdefault((i, j - i + p), p)
            i = j + 1
    return sorted((start, p, n) for (start, n), p in found.items())


def test_every_difference_is_covered():
    assert {(a - b) % runs.MODULUS for a in runs.COVER for b in runs.COVER} == set(range(runs.MODULUS))


def test_runs_of_random_sequences():
    rng = random.Random(1)
    for _ in range(1500):
        n = rng.randint(0, 400)
        words = [rng.randint(1, rng.choice([1, 2, 3, 30])) for _ in range(n)]
        for _ in range(rng.randint(0, 3) if n else 0):
            start = rng.randrange(n)
            period = rng.randint(1, 1 + (n - start) // 3)
            for i in range(start + period, rng.randint(start, n)):
                words[i] = words[i - period]
        found = [(s, p, length) for s, length, p in runs.find_runs(np.array(words, dtype=np.int64)).tolist()]
        assert found == search(words, runs.MIN_WORDS, runs.MIN_PERIODS)


def test_common_extensions(monkeypatch):
    rng = np.random.default_rng(2)
    words = np.tile(rng.integers(1, 3, 150), 4)
    words[290] = 3
    i, j = np.triu_indices(len(words), 1)
    common = np.zeros((len(words) + 1, len(words) + 1), dtype=int)
    for a in range(len(words) - 1, -1, -1):
        common[a, :-1] = np.where(words[a] == words, common[a + 1, 1:] + 1, 0)
    np.testing.assert_array_equal(runs.Extensions(words).common(i, j), common[i, j])
    # Grids that are worked off in parts find the same runs.
    whole = runs.find_runs(words)
    monkeypatch.setattr(runs, "PAIRS_AT_ONCE", 100)
    np.testing.assert_array_equal(runs.find_runs(words), whole)


def test_collapsed_texts(spark, odd_texts):
    phrase = "to be or not to be that is "
    texts = [*odd_texts, "so " + phrase * 5 + "the question", "a b " * 11, "a b " * 12, "A a " * 30]
    found = {r["doc_id"]: r for r in runs.periodic_runs(documents(spark, texts)).collect()}
    assert len(found) == len(texts)
    at = len(odd_texts)
    assert [tuple(r) for r in found[at]["runs"]] == [(1, 40, 8)]
    assert found[at]["collapsed"] == "so " + phrase + "the question"
    assert found[at + 1]["runs"] == [] and found[at + 1]["collapsed"] == ("a b " * 11).strip()
    assert found[at + 2]["collapsed"] == "a b" and found[at + 3]["collapsed"] == "A a"
    assert found[0]["collapsed"] == "" and found[0]["runs"] == []
    assert found[odd_texts.index("word " * 40_000)]["collapsed"] == "word"
    assert runs.periodic_runs(documents(spark, [])).count() == 0
