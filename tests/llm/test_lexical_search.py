"""Ranked search against scoring every document for every item."""

from __future__ import annotations

import random
import re
from collections import Counter
from math import floor, log

import pytest
from corpora import documents

from panelcast.llm import lexical_search as search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def terms(text):
    return TERM.findall((text or "").translate(LOWER))


def score_all(docs, items, k):
    """(item, rank, doc_id, score) from every document's counts."""
    counts = [(i, Counter(terms(t))) for i, t in docs]
    filled = sum(bool(c) for _, c in counts)
    total = sum(sum(c.values()) for _, c in counts)
    holding = Counter(t for _, c in counts for t in c)
    rows = []
    for item, text in items:
        scores = []
        for doc_id, own in counts:
            norm = 10 + 90 * sum(own.values()) * filled // max(total, 1)
            score = sum(
                floor(1000 * log((2 * filled + 2) / (2 * holding[t] + 1))) * (10**9 * own[t] // (1000 * own[t] + 8 * norm))
                for t in set(terms(text))
                if t in own
            )
            if score:
                scores.append((-score, doc_id is None, doc_id))
        scores.sort(key=lambda s: (s[0], s[1], s[2] or 0))
        rows += [(item, rank, doc_id, -score) for rank, (score, _, doc_id) in enumerate(scores[:k], 1)]
    return rows


@pytest.mark.parametrize(("shard", "block", "k"), [(7, 2, 3), (50, 4, 10), (1 << 14, 128, 5)])
def test_ranking(spark, odd_texts, monkeypatch, shard, block, k):
    monkeypatch.setattr(search, "SHARD_DOCUMENTS", shard)
    monkeypatch.setattr(search, "BLOCK", block)
    rng = random.Random(shard)
    words = [f"w{i}" for i in range(60)] + ["Ünï", "é9", "A", "a"]
    weights = [1 / (i + 1) for i in range(len(words))]
    texts = [" ,".join(rng.choices(words, weights, k=rng.randint(0, 60))) for _ in range(400)]
    texts += [*odd_texts, *texts[:50]]
    items = [(i, "-".join(rng.sample(words, rng.randint(1, 12)))) for i in range(25)]
    items += [(90, None), (91, ""), (92, "absent"), (93, "one word é")]
    docs = documents(spark, texts)
    found = search.search_documents(docs, spark.createDataFrame(items, "item_id long, text string"), k)
    assert sorted(map(tuple, found.collect())) == sorted(score_all(list(enumerate(texts)), items, k))


def test_shards_prune_without_loss(monkeypatch):
    """Whole lists and blocks are left out, and the best documents stay."""
    monkeypatch.setattr(search, "BLOCK", 8)
    rng = random.Random(5)
    texts = [[0] * rng.randint(1, 3) + [1] * (i % 2) + [2] * (i % 40 == 0) + [3] * (rng.random() < 0.02) for i in range(2000)]
    import numpy as np
    import pandas as pd

    row = search.index_row(list(range(2000)), [len(t) for t in texts], [np.array(t) for t in texts])
    frame = pd.DataFrame([row], columns=[f.split()[0] for f in search._INDEX.split(", ")])
    shard = search.Shard(next(frame.itertuples()), 2000, sum(map(len, texts)))
    read, unpack = [], shard.unpack
    shard.unpack = lambda blocks: (read.append(len(blocks)), unpack(blocks))[1]
    weights = np.array([1, 700, 3700, 4000])
    doc_ids, scores = shard.search(np.arange(4), weights, 5)
    best = search._best(doc_ids, scores, 5)
    share = lambda tf, n: 10**9 * tf // (1000 * tf + 8 * (10 + 90 * n * 2000 // sum(map(len, texts))))
    every = [sum(int(w) * share(t.count(i), len(t)) for i, w in enumerate(weights) if i in t) for t in texts]
    assert best[1].tolist() == sorted(every, reverse=True)[:5]
    assert best[0].tolist() == sorted(range(2000), key=lambda i: (-every[i], i))[:5]
    assert sum(read) < len(shard.first) / 2


def test_missing_and_repeated_ids(spark):
    rows = [(None, "a b"), (2**53 + 1, "a b"), (2**53, "a b"), (5, "c"), (5, "c"), (6, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    items = [(1, "a"), (1, "b"), (None, "c"), (3, "c")]
    found = search.search_documents(docs, spark.createDataFrame(items, "item_id long, text string"))
    ranks = sorted(((r["item_id"] or 0, r["rank"], r["doc_id"]) for r in found.collect()), key=lambda r: r[:2])
    assert ranks == [(0, 1, 5), (0, 2, 5), (1, 1, 2**53), (1, 2, 2**53 + 1), (1, 3, None), (3, 1, 5), (3, 2, 5)]


def test_nothing_to_search(spark):
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert search.search_documents(documents(spark, []), items).count() == 0
    assert search.search_documents(documents(spark, ["a"]), items.where("false")).count() == 0
