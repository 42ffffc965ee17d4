"""The language model against sums over all paths, plain word counts and odd tables."""

from __future__ import annotations

from collections import Counter
from itertools import product
from math import log10

import numpy as np
import pytest
from corpora import documents
from pyspark.sql import functions as F

from panelcast.llm import hidden_markov as hmm


def model(states, classes, seed=1):
    rng = np.random.default_rng(seed)
    move, emit = rng.random((states, states)), rng.random((classes, states))
    return hmm.Model(np.full(states, 1 / states), move / move.sum(axis=1, keepdims=True), emit / emit.sum(axis=0))


def paths(model, text):
    """Every path of states, the first one silent, with its probability."""
    for path in product(range(len(model.start)), repeat=len(text) + 1):
        p = model.start[path[0]]
        for a, b, token in zip(path, path[1:], text, strict=False):
            p *= model.move[a, b] * model.emit[token, b]
        yield path, p


@pytest.fixture(params=[1, 2, 64])
def segment(request, monkeypatch):
    monkeypatch.setattr(hmm, "SEGMENT", request.param)
    monkeypatch.setattr(hmm, "TOKENS_AT_ONCE", 2 * request.param)


def test_recursion_sums_all_paths(segment):
    own, texts = model(3, 5), [[0], [1, 4, 2], [3, 3, 0, 1, 2, 4], [2, 2]]
    found = hmm.Segments(own, np.concatenate(texts).astype("<u2"), np.array(list(map(len, texts))))
    start, move, emit = np.zeros(3), np.zeros((3, 3)), np.zeros((5, 3))
    for text, total in zip(texts, found.totals, strict=True):
        every = list(paths(own, text))
        probability = sum(p for _, p in every)
        assert total == pytest.approx(log10(probability))
        for path, p in every:
            start[path[0]] += p / probability
            for a, b, token in zip(path, path[1:], text, strict=False):
                move[a, b] += p / probability
                emit[token, b] += p / probability
    for counted, expected in zip(found.expected_counts(), (start, move, emit), strict=True):
        np.testing.assert_allclose(counted, expected)


def test_scores(spark, odd_texts):
    texts = [*odd_texts, *["red Green blue", "blue green\tred red", "un deux trois", "trois deux un un"] * 30, "red unseen"]
    docs = documents(spark, texts)
    training = F.col("doc_id") < len(texts) - 1
    rows = {r["doc_id"]: r for r in hmm.score_texts(docs, training).collect()}
    words = [[*(t or "").encode().lower().split(), None] for t in texts]
    counts = Counter(w for own in words[:-1] for w in own)
    n, distinct = sum(counts.values()), len(counts)
    assert len(rows) == len(texts)
    for i, own in enumerate(words):
        base = sum(log10((counts[w] + 1) / (n + distinct + 1)) for w in own)
        assert (rows[i]["n_tokens"], rows[i]["train_tokens"]) == (len(own), n)
        assert rows[i]["n_known"] == sum(counts[w] > 0 for w in own)
        assert rows[i]["base_score"] == pytest.approx(base)
        assert rows[i]["score"] < 0
    # Which words go together tells more than how frequent they are.
    assert all(rows[i]["score"] > rows[i]["base_score"] for i in range(len(odd_texts), len(texts) - 1))


def test_rare_words_are_looked_up(spark, monkeypatch):
    monkeypatch.setattr(hmm, "KNOWN_WORDS", 3)
    docs = documents(spark, ["a a a a b", "b c a a", "c d", "e a a a a a", "new"])
    found = hmm.score_texts(docs, F.col("doc_id") < 4).orderBy("doc_id").collect()
    assert [r["n_known"] for r in found] == [6, 5, 3, 7, 1]
    n, distinct = 21, 6
    assert found[2]["base_score"] == pytest.approx(log10(3) + log10(2) + log10(5) - 3 * log10(n + distinct + 1))


def test_without_training_or_documents(spark):
    found = hmm.score_texts(documents(spark, ["a b", None]), F.lit(False)).orderBy("doc_id").collect()
    assert [(r["n_known"], r["train_tokens"], r["base_score"]) for r in found] == [(0, 0, 0.0), (0, 0, 0.0)]
    assert hmm.score_texts(documents(spark, []), F.lit(True)).count() == 0


def test_held_out_texts_of_the_corpus(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    found = hmm.score_texts(docs, F.col("doc_id") % 5 != 0).where(~F.col("training"))
    base, score = found.agg(F.sum("base_score"), F.sum("score")).first()
    assert score > 0.97 * base
