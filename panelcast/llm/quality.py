"""Quality classifier: averaged embeddings of hashed words and character n-grams, softmax output.

The embeddings and the output layer are learned together by stochastic
gradient descent on a bounded sample of labelled documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.llm import ngrams
from panelcast.llm.common import hash_sample

BITS = 16
SHORTEST, LONGEST = 2, 4
DIMENSIONS = 8
TRAINING_DOCUMENTS = 4000
EPOCHS = 6
RATE = 0.5
# Bucket that stands for a word said twice in a row.
REPEATED = 0


def _features(text: str) -> Iterator[np.ndarray]:
    """Buckets of the words, of the words that repeat the one before, and of the n-grams."""
    words = ngrams.words(text, BITS)
    yield words
    yield np.full(np.count_nonzero(words[1:] == words[:-1]), REPEATED, dtype=np.int64)
    yield from ngrams.character_ngrams(text, SHORTEST, LONGEST, BITS)


def feature_counts(text: str | None) -> np.ndarray:
    """How often each bucket occurs in a text; words use the same buckets as n-grams."""
    counts = np.zeros(1 << BITS, dtype=np.int64)
    if text:
        for buckets in _features(text):
            np.add.at(counts, buckets, 1)
    return counts


@dataclass(frozen=True)
class QualityModel:
    """What each bucket adds to the log odds of label 1, and the log odds of an empty text.

    The output layer is linear in the averaged embedding, so embedding and
    output weights fold into one number for each bucket once training ends.
    """

    log_odds: np.ndarray
    bias: float

    def score(self, text: str | None) -> float:
        total, n = 0.0, 0
        if text:
            for buckets in _features(text):
                total += float(self.log_odds[buckets].sum())
                n += len(buckets)
        return float(1 / (1 + np.exp(-np.clip(self.bias + total / max(1, n), -30, 30))))


def train(examples: list[tuple[np.ndarray, np.ndarray, int]], seed: int = 7) -> QualityModel:
    """Learn from (buckets, their shares of the text, label 0 or 1); without examples all scores are 0.5."""
    rng = np.random.default_rng(seed)
    embedding = rng.uniform(-1 / DIMENSIONS, 1 / DIMENSIONS, (1 << BITS, DIMENSIONS))
    output, bias = np.zeros((DIMENSIONS, 2)), np.zeros(2)
    steps, step = EPOCHS * len(examples), 0
    for _ in range(EPOCHS):
        for i in rng.permutation(len(examples)):
            buckets, shares, label = examples[i]
            rate = RATE * (1 - step / steps)
            step += 1
            hidden = shares @ embedding[buckets]
            logits = hidden @ output + bias
            error = np.exp(logits - logits.max())
            error /= error.sum()
            error[label] -= 1
            back = output @ error
            output -= rate * np.outer(hidden, error)
            bias -= 0.1 * rate * error
            # Shares are small, so embeddings take larger steps than the output layer.
            embedding[buckets] -= np.outer(rate * shares * len(buckets) ** 0.5, back)
    return QualityModel(embedding @ (output[:, 1] - output[:, 0]), float(bias[1] - bias[0]))


def fit_quality(
    labelled: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    label: str = "quality",
    max_documents: int = TRAINING_DOCUMENTS,
) -> QualityModel:
    """Fit on a hash sample of about ``max_documents`` rows that have a label.

    Texts become sparse counts on the executors; the driver gets those counts
    for the sample only.
    """

    @F.pandas_udf("buckets binary, counts binary")
    def features(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            counts = feature_counts(text)
            seen = np.flatnonzero(counts)
            rows.append((seen.astype("<u2").tobytes(), counts[seen].astype("<u4").tobytes()))
        return pd.DataFrame(rows, columns=["buckets", "counts"])

    rows = labelled.select(
        F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), F.col(label).cast("int").alias("label")
    ).dropna(subset=["text", "label"])
    sample = hash_sample(rows, max_documents, "doc_id").select(features("text").alias("x"), "label")
    examples = []
    for row in sample.orderBy(F.xxhash64("x.buckets", "x.counts"), "label").toLocalIterator():
        counts = np.frombuffer(row["x"]["counts"], dtype="<u4")
        if len(counts):
            shares = (counts / counts.sum()).astype(np.float32)
            examples.append((np.frombuffer(row["x"]["buckets"], dtype="<u2"), shares, int(row["label"] == 1)))
    return train(examples)


def score_quality(docs: DataFrame, model: QualityModel, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: doc_id and score, the probability of label 1.

    Null and empty texts get the score of a text without features. The
    broadcast model is half a megabyte.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series([shared.value.score(x) for x in batch], dtype="float64")

    return docs.select(F.col(doc_id).alias("doc_id"), score(F.col(text)).alias("score"))
