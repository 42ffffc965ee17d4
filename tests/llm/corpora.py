"""Document tables built from lists of texts."""

from __future__ import annotations

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, score double, key string"


def documents(spark, texts, langs=None):
    """A documents table with two extra columns whose names operators also use."""
    langs = langs or [None] * len(texts)
    rows = [(i, t, lang, None, None, 0.5, "k") for i, (t, lang) in enumerate(zip(texts, langs, strict=True))]
    return spark.createDataFrame(rows, DOCUMENTS)
