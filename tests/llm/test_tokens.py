"""Encoders against the tokenizers library, and packing as an exact partition of all tokens."""

from __future__ import annotations

import os
import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from corpora import documents
from tokenizers import Tokenizer

from panelcast.llm import encoding, packing
from panelcast.llm.vocabulary import byte_level_encoding, word_encoder

PARTS = ["a", "th", "e", " ", "  ", "\n", "'s", "'", "re", "!", "é", "漢", "12", "<|endoftext|>", "<|", "|>", "😀", "z" * 30, "\t"]


def vocabulary(name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    with open(path, encoding="utf-8") as file:
        return path, file.read()


def mixtures(n, seed=1):
    rng = random.Random(seed)
    return ["".join(rng.choices(PARTS[: rng.randint(2, len(PARTS))], k=rng.randint(1, 100))) for _ in range(n)]


def test_tree_encoding_is_that_of_the_whole_text():
    _, model = vocabulary("byte_bpe_50k.json")
    library, merges = Tokenizer.from_str(model), byte_level_encoding(model)
    for i, text in enumerate(mixtures(3000)):
        ids = library.encode(text, add_special_tokens=False).ids
        assert encoding.encode(merges, text, leaf=1 + i % 17) == ids
        assert encoding.decode(merges, ids) == library.decode(ids, skip_special_tokens=False)


def test_word_encoder():
    _, model = vocabulary("word_bpe_49k.json")
    library, texts = Tokenizer.from_str(model), mixtures(2000, 2)
    for text, ids in zip(texts, word_encoder(model).encode(texts), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == library.encode(text, add_special_tokens=False).ids


def test_round_trip_of_odd_texts(spark, odd_texts):
    path, _ = vocabulary("byte_bpe_50k.json")
    docs = documents(spark, odd_texts)
    found = docs.select("doc_id", encoding.encoder(spark, path)(docs["text"]).alias("x")).collect()
    assert all(r["x"]["decoded"] == (odd_texts[r["doc_id"]] or "") for r in found)


@pytest.mark.parametrize("window", [64, 2048])
def test_every_token_lies_in_one_piece(spark, odd_texts, window):
    path, model = vocabulary("word_bpe_49k.json")
    texts = [*odd_texts, *mixtures(200, 3)]
    tokens = packing.stored(packing.tokenised(documents(spark, texts), path), "tokens")
    pieces = packing.pack_documents(tokens, window).collect()
    library, found, sequences = Tokenizer.from_str(model), defaultdict(list), defaultdict(list)
    for p in pieces:
        found[p["doc_id"]].append(p)
        sequences[p["sequence_id"]].append((p["offset"], len(p["ids"]) // 4))
    assert len(found) == len(texts)
    for doc_id, own in found.items():
        own.sort(key=lambda p: p["start"])
        ids = [*library.encode(texts[doc_id] or "", add_special_tokens=False).ids, packing.END_TOKEN]
        assert np.frombuffer(b"".join(p["ids"] for p in own), "<u4").tolist() == ids
        assert {p["doc_tokens"] for p in own} == {len(ids)}
        assert [p["start"] for p in own] == [sum(len(q["ids"]) // 4 for q in own[:i]) for i in range(len(own))]
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end and length > 0
            end += length
        assert end <= window and end & (end - 1) == 0


def test_texts_are_encoded_a_few_at_a_time():
    batch = pa.RecordBatch.from_pydict({"doc_id": list(range(5000)), "text": ["a"] * 4999 + [None]})
    seen = []

    def encode(texts):
        seen.append(len(texts))
        return [t.encode() for t in texts]

    found = packing.encoded([batch], encode)
    assert next(found).num_rows == seen[0] <= 256
    assert len(seen) == 1
    assert sum(b.num_rows for b in found) + seen[0] == 5000


def test_neighbours_share_words():
    rng = np.random.default_rng(1)
    topics = [rng.integers(100 * t, 100 * t + 100, 50).astype("<u4") for t in rng.permutation(np.arange(40) % 8)]
    pieces, _ = packing.pack(topics, np.ones(800), 50.0, window=250)
    sequences = defaultdict(set)
    for document, _, _, sequence, _ in pieces:
        sequences[sequence].add(int(topics[document][0]) // 100)
    assert np.mean([len(s) for s in sequences.values()]) < 1.5


def test_short_documents_fill_a_window_with_their_own_topic():
    rng = np.random.default_rng(2)
    topics = [rng.integers(100 * t + 2, 100 * t + 17, 10).astype("<u4") for t in rng.permutation(np.arange(800) % 8)]
    pieces, _ = packing.pack(topics, np.ones(800), 10.0, window=500)
    sequences = defaultdict(set)
    for document, _, _, sequence, _ in pieces:
        sequences[sequence].add(int(topics[document][0]) // 100)
    assert np.mean([len(s) for s in sequences.values()]) < 1.2


def test_documents_are_spread_over_ranges_by_place_and_hash():
    rng = np.random.default_rng(4)
    # Half of all documents have the same place.
    places, hashes = np.where(rng.random(5000) < 0.5, 7, rng.integers(0, 20, 5000)), rng.integers(-(1 << 62), 1 << 62, 5000)
    numbers = packing.range_numbers(places, hashes, *packing.range_bounds(places, hashes, 8))
    assert np.bincount(numbers).tolist() == [625] * 8
    assert (np.diff(numbers[np.lexsort((hashes, places))]) >= 0).all()


def test_related_documents_stored_apart_meet(spark):
    """The best neighbours by BM25 over all documents lie in a document's own shard, a tenth of the corpus."""
    rng, n = np.random.default_rng(3), 4000
    words = rng.integers(2, 5000, (40, 60))
    # Half of each text is of its topic, half of words that all topics use.
    texts = [np.append(rng.choice(words[i % 40], 40), rng.integers(5000, 5300, 40)).astype("<u4") for i in range(n)]
    rows = [(str(i), t.tobytes()) for i, t in enumerate(texts)]
    tokens = packing.stored(spark.createDataFrame(rows, "doc_id string, ids binary").repartition(7), "tokens")
    idf, mean_length, total = packing.corpus_statistics(tokens)
    assert total == 80 * n
    order = [int(r["doc_id"]) for r in packing.sorted_by_content(tokens, idf, mean_length, 3).collect()]
    assert sorted(order) == list(range(n))
    shard = np.empty(n, dtype=int)
    shard[order] = np.arange(n) // (n // 10)
    weights = np.zeros((n, len(idf)), dtype=np.float32)
    for i, text in enumerate(texts):
        own, weight = packing.term_weights(text, idf, mean_length)
        weights[i, own] = weight
    found = []
    for seed in range(0, n, 40 + 1):
        scores = weights[:, np.unique(texts[seed])].sum(axis=1)
        scores[seed] = 0
        found.append(np.mean(shard[np.argsort(-scores)[:16]] == shard[seed]))
    assert np.mean(found) >= 0.9


def test_no_documents(spark):
    assert packing.pack_texts(documents(spark, []), vocabulary("word_bpe_49k.json")[0]).count() == 0
