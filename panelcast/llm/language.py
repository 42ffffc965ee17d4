"""Language identification by multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm import ngrams
from panelcast.llm.common import hash_sample

BITS = 15
LONGEST = 3
TRAINING_DOCUMENTS = 20_000
UNDETERMINED = "und"
# n-grams overlap, so a text counts as this many independent ones at most when its score is worked out.
INDEPENDENT = 60


@dataclass(frozen=True)
class LanguageModel:
    """Log prior of each language, and log probability of each n-gram bucket in it."""

    languages: list[str]
    log_prior: np.ndarray
    log_probability: np.ndarray

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and its probability; ``und`` and 0 for texts without a letter."""
        if text is None or not self.languages or not any(c.isalpha() for c in text):
            return UNDETERMINED, 0.0
        total, n = np.zeros(len(self.languages)), 0
        for buckets in ngrams.character_ngrams(text.lower(), 1, LONGEST, BITS):
            total += self.log_probability[buckets].sum(axis=0)
            n += len(buckets)
        # Prior and evidence are scaled alike, so that the likeliest language stays the same.
        total = (self.log_prior + total) * min(1.0, INDEPENDENT / n)
        weights = np.exp(total - total.max())
        best = int(np.argmax(weights))
        return self.languages[best], float(weights[best] / weights.sum())


def _bucket_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    counts: dict[str, np.ndarray] = {}
    documents: dict[str, int] = {}
    for batch in batches:
        for text, lang in zip(batch["text"], batch["lang"], strict=True):
            own = counts.setdefault(lang, np.zeros(1 << BITS, dtype=np.int64))
            documents[lang] = documents.get(lang, 0) + 1
            for buckets in ngrams.character_ngrams(text.lower(), 1, LONGEST, BITS):
                own += np.bincount(buckets, minlength=1 << BITS)
    for lang, own in counts.items():
        seen = np.flatnonzero(own)
        yield pd.DataFrame({"lang": lang, "bucket": np.append(seen, -1), "n": np.append(own[seen], documents[lang])})


def fit_languages(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    lang: str = "lang",
    max_documents: int = TRAINING_DOCUMENTS,
) -> LanguageModel:
    """Fit the model on a hash sample of about ``max_documents`` rows with text and language.

    Each task sums its own documents, so what is shuffled and brought to the
    driver is at most 2**15 counts for each language.
    """
    labelled = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), F.col(lang).alias("lang"))
    sample = hash_sample(labelled.dropna(subset=["text", "lang"]), max_documents, "doc_id")
    sums = (
        sample.select("text", "lang")
        .mapInPandas(_bucket_counts, "lang string, bucket long, n long")
        .groupBy("lang", "bucket")
        .agg(F.sum("n").alias("n"))
        .toPandas()
    )
    languages = sorted(sums["lang"].unique())
    counts = np.zeros((len(languages), (1 << BITS) + 1))
    counts[[languages.index(x) for x in sums["lang"]], sums["bucket"]] = sums["n"]
    documents, counts = counts[:, -1], counts[:, :-1] + 0.5
    log_probability = np.log(counts / counts.sum(axis=1, keepdims=True)).T
    return LanguageModel(languages, np.log(documents / max(1, documents.sum())), np.ascontiguousarray(log_probability))


def language_of(spark: SparkSession, model: LanguageModel, text: Column) -> Column:
    """Struct (lang, score) of a text column. The model is broadcast: 256 KB for each language."""
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double")
    def predict(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in texts:
            yield pd.DataFrame([shared.value.predict(x) for x in batch], columns=["lang", "score"])

    return predict(text)


def identify_languages(docs: DataFrame, model: LanguageModel, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: doc_id, lang_pred (``und`` for texts that are null or have no letter), score."""
    found = language_of(docs.sparkSession, model, F.col(text))
    return docs.select(F.col(doc_id).alias("doc_id"), found.alias("found")).select(
        "doc_id", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score")
    )


def keep_identified(docs: DataFrame, model: LanguageModel, text: str = "text", min_score: float = 0.5) -> DataFrame:
    """The documents whose language is known with at least ``min_score``; their columns stay as they are."""
    found = language_of(docs.sparkSession, model, F.col(text))
    return docs.where((found["lang"] != UNDETERMINED) & (found["score"] >= min_score))
