"""The corpus operators applied to the tables of a corpus folder, ``<root>/<table>.parquet``.

Every function takes ``(spark, root)`` and returns one row per document, piece
or match. Digest columns stand for texts, token ids and spans, so that results
stay narrow.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm import (
    encoding,
    fuzzy,
    hidden_markov,
    language,
    lexical_search,
    lines,
    packing,
    quality,
    runs,
    secrets,
    simhash,
)
from panelcast.llm.common import hash_sample, held_out

QUALITY_THRESHOLD = 0.7


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """Path of a tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets of every document, with counts by format and a digest of the spans found by format."""
    docs = _table(spark, root, "documents")
    ratios = secrets.fit_log_ratios(secrets.training_samples(docs))
    found = secrets.scan_secrets(docs, ratios)

    def count(kind: int) -> Column:
        # A second parameter of the lambda would get the position of the element.
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")

    return found.select(
        "doc_id",
        *[count(k).alias(f"n_{secrets.KINDS[k]}") for k in range(3)],
        F.sha2(secrets.spans_text(F.filter("secrets", lambda s: s["kind"] < 3)), 256).alias("base_sha256"),
        secrets.spans_text(F.col("secrets")).alias("spans"),
    )


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document, learned from the labelled ones that aren't held out."""
    docs = _table(spark, root, "documents")
    labels = _table(spark, root, "labels").select("doc_id", "quality").where(~held_out(F.col("doc_id")))
    # Sampled before the join, so that only a bounded table meets the texts and these stay where they are.
    labels = hash_sample(labels.dropna(), quality.TRAINING_DOCUMENTS, "doc_id")
    model = quality.fit_quality(docs.select("doc_id", "text").join(F.broadcast(labels), "doc_id"))
    return quality.score_quality(docs, model).select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted"),
    )


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate component of every document."""
    found = simhash.near_duplicates(_table(spark, root, "documents"))
    return found.select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )


def documents_without_common_lines(spark: SparkSession, root: str) -> DataFrame:
    """How many lines each document has and loses, and a digest of what it keeps."""
    found = lines.split_off_common_lines(_table(spark, root, "documents"))
    return found.select(
        F.col("doc.doc_id").alias("doc_id"),
        F.col("n_lines").cast("long").alias("n_lines"),
        F.col("n_dropped").cast("long").alias("n_dropped"),
        F.sha2(F.coalesce("kept", F.lit("")), 256).alias("kept_sha256"),
    )


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences, with a checksum of its token ids."""
    packed = packing.pack_texts(_table(spark, root, "documents"), tokenizer_file("word_bpe_49k.json"))
    return packed.select(
        "doc_id",
        "start",
        (F.length("ids") / 4).cast("long").alias("length"),
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Number and digest of every document's byte-level token ids, and a digest of the text that they decode to."""
    round_trip = encoding.encoder(spark, tokenizer_file("byte_bpe_50k.json"))
    coded = _table(spark, root, "documents").select("doc_id", round_trip(F.col("text")).alias("coded"))
    return coded.select(
        "doc_id",
        (F.length("coded.ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("coded.ids", 256).alias("ids_sha256"),
        F.sha2("coded.decoded", 256).alias("decoded_sha256"),
    )


def document_likeness(spark: SparkSession, root: str) -> DataFrame:
    """Every document's fingerprint, held against an edited copy and against the next document."""
    return fuzzy.compare_neighbours(_table(spark, root, "documents"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learned from those that aren't held out."""
    docs = _table(spark, root, "documents")
    model = language.fit_languages(docs.where(~held_out(F.col("doc_id"))))
    found = language.identify_languages(docs, model)
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")


def document_probabilities(spark: SparkSession, root: str) -> DataFrame:
    """Log10 probability of every document under a language model of those that aren't held out (one in 7 is)."""
    held = held_out(F.col("doc_id"), 7)
    scored = hidden_markov.score_texts(_table(spark, root, "documents"), ~held)
    return scored.select(
        "doc_id", (~F.col("training")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def documents_for_benchmark(spark: SparkSession, root: str) -> DataFrame:
    """The 10 documents that match each benchmark item best."""
    return lexical_search.search_documents(_table(spark, root, "documents"), _table(spark, root, "benchmark"), 10)


def document_runs(docs: DataFrame) -> DataFrame:
    """Number of periodic runs of each document, the one that repeats most often, and digests of all runs and of what stays."""
    found = runs.periodic_runs(docs)
    # By start, then period, so that the first of equals stays.
    most = F.reduce(
        F.slice("runs", 2, F.greatest(F.size("runs") - 1, F.lit(0))),
        F.get("runs", F.lit(0)),
        lambda a, b: F.when(b["length"] * a["period"] > a["length"] * b["period"], b).otherwise(a),
    )
    listed = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        most.alias("most"),
        F.sha2(F.array_join(listed, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    ).select(
        "doc_id",
        "n_runs",
        "most.start",
        "most.length",
        "most.period",
        F.expr("1000 * most.length div most.period").alias("exponent_milli"),
        "runs_sha256",
        "collapsed_sha256",
    )
