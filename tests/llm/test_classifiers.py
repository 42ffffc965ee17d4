"""Language identification and quality scores: accuracy on rows that training didn't see, and odd rows."""

from __future__ import annotations

import random

import numpy as np
from corpora import documents

from panelcast.llm import language, quality

WORDS = {
    "en": "the of and house there with thing other would people from river".split(),
    "de": "der die und haus über schön nicht wasser straße zeit auch werden".split(),
    "fr": "le la et maison être avec chose autre père eau très rivière".split(),
}


def prose(rng, lang, n):
    return " ".join(rng.choice(WORDS[lang]) for _ in range(n))


def test_language_of_unseen_texts(spark, odd_texts):
    rng = random.Random(3)
    langs = [rng.choice(list(WORDS)) for _ in range(300)]
    train = documents(spark, [prose(rng, x, 40) for x in langs] + ["no language here", None], [*langs, None, "en"])
    model = language.fit_languages(train)
    assert model.languages == sorted(WORDS)
    tests = [(x, prose(rng, x, 6)) for x in WORDS for _ in range(40)]
    found = language.identify_languages(documents(spark, [t for _, t in tests]), model).orderBy("doc_id").collect()
    assert sum(r["lang_pred"] == x for r, (x, _) in zip(found, tests, strict=True)) >= 117
    assert all(0 <= r["score"] <= 1 for r in found)

    odd = language.identify_languages(documents(spark, odd_texts), model).orderBy("doc_id").collect()
    has_letter = [any(c.isalpha() for c in t or "") for t in odd_texts]
    assert [r["lang_pred"] != "und" for r in odd] == has_letter
    docs = documents(spark, [prose(rng, "de", 30), "123", None])
    assert [r["doc_id"] for r in language.keep_identified(docs, model).collect()] == [0]


def test_long_texts_of_a_rare_language_close_to_a_frequent_one():
    buckets = np.full((1 << language.BITS, 2), -10.0)
    buckets[:, 1] += 0.05
    model = language.LanguageModel(["frequent", "rare"], np.log([0.999, 0.001]), buckets)
    assert model.predict("word")[0] == "frequent"
    lang, score = model.predict("word " * 500)
    assert lang == "rare" and 0.5 < score < 1


def test_no_training_rows(spark):
    model = language.fit_languages(documents(spark, []))
    assert model.predict("text") == ("und", 0.0)
    assert quality.train([]).score("text") == 0.5


def test_quality_of_unseen_texts(spark, odd_texts):
    rng = random.Random(4)

    def text(good):
        words = prose(rng, "en", 60)
        return words if good else "!! ".join(words.upper().split())

    labels = [int(rng.random() < 0.8) for _ in range(500)]
    rows = [(i, text(x), x) for i, x in enumerate(labels)] + [(900, None, 1), (901, "x", None)]
    model = quality.fit_quality(spark.createDataFrame(rows, "doc_id long, text string, quality int"))
    tests = [i % 2 for i in range(100)]
    found = quality.score_quality(documents(spark, [text(x) for x in tests]), model).orderBy("doc_id").collect()
    assert sum((r["score"] >= 0.7) == bool(x) for r, x in zip(found, tests, strict=True)) >= 97
    odd = quality.score_quality(documents(spark, odd_texts), model).collect()
    assert len(odd) == len(odd_texts) and all(0 <= r["score"] <= 1 for r in odd)


def test_training_counts_all_of_a_long_text(spark, monkeypatch):
    text = "ab" * 70_000
    monkeypatch.setattr(quality, "train", lambda examples: examples)
    rows = spark.createDataFrame([(1, text, 1)], "doc_id long, text string, quality int")
    ((buckets, shares, _),) = quality.fit_quality(rows)
    counts = quality.feature_counts(text)
    assert np.allclose(shares, counts[buckets] / counts.sum(), rtol=1e-5)
