"""Training sequences of related documents, by lexical retrieval.

Documents are encoded and sorted by content, so that related ones meet wherever
they were stored: a document's place is given by the nearest of a few hundred
centres learned from a sample, then by the next nearest ones. Runs of sorted
documents are shards. Each has a BM25 inverted index, with document frequencies
of the whole corpus. A seed document opens a sequence, and its best unused
neighbours fill it, as long as there are any. A document that doesn't fit is cut,
and its rest opens the next sequence.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from panelcast.llm.common import frame_of, hash_sample, stored
from panelcast.llm.vocabulary import word_encoder

SEQUENCE_TOKENS = 2048
END_TOKEN = 1
SHARD_DOCUMENTS = 2048
SHARD_TOKENS = 1 << 22
TEXTS_AT_ONCE = 256
K1, B = 1.2, 0.75
# A term is frequent in a shard if at least one in so many documents holds it.
FREQUENT = 16
# Centres are learned from about this many documents, each reduced to this many numbers.
SAMPLE_DOCUMENTS, SKETCH = 8192, 64
CENTRES, NEAREST, LEARNING_STEPS = 256, 3, 10
# While there are few partitions, one has this many tokens, and beyond that at most the second number.
FEW_PARTITIONS = 64
PARTITION_TOKENS = 1 << 25


def encoded(batches: Iterable[pa.RecordBatch], encode: Callable[[list[str]], list[bytes]]) -> Iterator[pa.RecordBatch]:
    """(doc_id, ids) of (doc_id, text), in small batches, so that a task holds few texts and token ids at once."""
    end = np.array([END_TOKEN], dtype="<u4").tobytes()
    for batch in batches:
        for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
            part = batch.slice(at, TEXTS_AT_ONCE)
            ids = [x + end for x in encode([t or "" for t in part.column(1).to_pylist()])]
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(ids, pa.binary())], ["doc_id", "ids"])


def tokenised(docs: DataFrame, tokenizer: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, ids): each text's token ids and the end token, as little-endian unsigned 32-bit numbers."""
    model = docs.sparkSession.sparkContext.broadcast(Path(tokenizer).read_text(encoding="utf-8"))

    def ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return encoded(batches, word_encoder(model.value).encode)

    named = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    return named.mapInArrow(ids, StructType([named.schema["doc_id"], StructField("ids", BinaryType())]))


def _token_frequencies(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    documents, places, count, total = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64), 0, 0
    for batch in batches:
        for ids in batch["ids"]:
            tokens = np.frombuffer(ids, dtype="<u4")
            if (top := int(tokens.max())) >= len(documents):
                documents, places = (np.pad(x, (0, 2 * top + 1 - len(x))) for x in (documents, places))
            # Of equal tokens, the one whose place is kept counts.
            own = np.arange(len(tokens))
            places[tokens] = own
            documents[tokens[places[tokens] == own]] += 1
            count, total = count + 1, total + len(tokens)
    seen = np.flatnonzero(documents)
    yield pd.DataFrame({"token": np.append(seen, [-1, -2]), "n": np.append(documents[seen], [count, total])})


def corpus_statistics(tokens: DataFrame) -> tuple[np.ndarray, float, int]:
    """Inverse document frequency of every token, the mean length and the number of tokens, over all documents.

    Each task counts for itself; the driver gets a row for each token of the vocabulary.
    """
    counts = tokens.select("ids").mapInPandas(_token_frequencies, "token long, n long")
    sums = counts.groupBy("token").agg(F.sum("n").alias("n")).toPandas().set_index("token")["n"]
    documents, total = int(sums.get(-1, 0)), int(sums.get(-2, 0))
    seen = sums[sums.index >= 0]
    frequency = np.zeros(int(seen.index.max()) + 1 if len(seen) else 1)
    frequency[seen.index] = seen.to_numpy()
    idf = np.log1p((documents - frequency + 0.5) / (frequency + 0.5))
    # Every document has the end token, so sharing it tells nothing.
    idf[END_TOKEN : END_TOKEN + 1] = 0
    return idf, total / max(1, documents), total


def term_weights(tokens: np.ndarray, idf: np.ndarray, mean_length: float) -> tuple[np.ndarray, np.ndarray]:
    """A document's distinct terms and their BM25 weights."""
    own, counts = np.unique(tokens, return_counts=True)
    norm = K1 * (1 - B + B * len(tokens) / mean_length)
    return own, (idf[own] * counts * (K1 + 1) / (counts + norm)).astype(np.float32)


def sketches(
    documents: Iterable[bytes], idf: np.ndarray, mean_length: float, directions: np.ndarray
) -> np.ndarray:
    """Each document's weights along random directions, scaled to length 1, so that products tell likeness."""
    rows = []
    for ids in documents:
        own, weights = term_weights(np.frombuffer(ids, dtype="<u4"), idf, mean_length)
        rows.append(weights @ directions[own])
    found = np.array(rows, dtype=np.float32).reshape(-1, SKETCH)
    return found / np.maximum(np.linalg.norm(found, axis=1, keepdims=True), 1e-9)


def learn_centres(sample: np.ndarray) -> np.ndarray:
    """Centres of groups of similar sketches, neighbouring ones next to each other."""
    centres = sample[np.linspace(0, len(sample) - 1, min(CENTRES, len(sample))).astype(int)]
    for _ in range(LEARNING_STEPS):
        nearest = np.argmax(sample @ centres.T, axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, sample)
        length = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(length > 0, sums / np.maximum(length, 1e-9), centres)
    likeness, chain = centres @ centres.T, [0]
    left = np.ones(len(centres), dtype=bool)
    for _ in centres[1:]:
        left[chain[-1]] = False
        chain.append(int(np.argmax(np.where(left, likeness[chain[-1]], -np.inf))))
    return centres[chain]


def places(found: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """A whole number for each sketch: the number of its nearest centre, then of the next ones."""
    nearest = np.argsort(-(found @ centres.T), axis=1, kind="stable")[:, :NEAREST]
    return nearest @ CENTRES ** np.arange(nearest.shape[1])[::-1]


def range_bounds(found: np.ndarray, hashes: np.ndarray, ranges: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and hashes that cut a sample, sorted by both, into ``ranges`` equal parts."""
    cuts = np.lexsort((hashes, found))[np.arange(1, ranges) * len(found) // ranges]
    return found[cuts], hashes[cuts]


def range_numbers(
    found: np.ndarray, hashes: np.ndarray, bound_places: np.ndarray, bound_hashes: np.ndarray
) -> np.ndarray:
    """The range of each document: how many bounds are not above its place and hash."""
    first, end = (np.searchsorted(bound_places, found, side) for side in ("left", "right"))
    for i in np.flatnonzero(first < end):
        first[i] += np.searchsorted(bound_hashes[first[i] : end[i]], hashes[i], "right")
    return first.astype(np.int32)


def sorted_by_content(tokens: DataFrame, idf: np.ndarray, mean_length: float, partitions: int) -> DataFrame:
    """``tokens`` (doc_id, ids) in ``partitions`` ranges of similar documents.

    Centres are learned from about ``SAMPLE_DOCUMENTS`` documents, of which the
    driver gets the sketches; every document is placed. Those with equal places are in
    the order of a hash, by which any number of copies is spread over partitions.
    """
    directions = np.random.default_rng(0).standard_normal((len(idf), SKETCH), dtype=np.float32)
    context = tokens.sparkSession.sparkContext
    shared = context.broadcast((idf, mean_length, directions))
    hashed = tokens.select("doc_id", "ids", F.xxhash64("doc_id", "ids").alias("_hash"))

    def sampled(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"sketch": list(sketches(batch["ids"], *shared.value)), "hash": batch["_hash"]})

    sample = hash_sample(hashed, SAMPLE_DOCUMENTS, "doc_id", "ids").select("ids", "_hash")
    # Copies of one row share a hash, so only the limit bounds the sample for certain.
    rows = sample.mapInPandas(sampled, "sketch array<float>, hash long").limit(2 * SAMPLE_DOCUMENTS).collect()
    if not rows:
        return tokens.select("doc_id", "ids")
    rows.sort()
    found = np.array([r["sketch"] for r in rows], dtype=np.float32)
    learned = learn_centres(found)
    bounds = range_bounds(places(found, learned), np.array([r["hash"] for r in rows]), partitions)
    centres = context.broadcast((learned, *bounds))

    @F.pandas_udf("place long, range int")
    def place(encoded: pd.Series, hashes: pd.Series) -> pd.DataFrame:
        learned, *bounds = centres.value
        found = places(sketches(encoded, *shared.value), learned)
        return pd.DataFrame({"place": found, "range": range_numbers(found, hashes.to_numpy(), *bounds)})

    placed = hashed.withColumn("_at", place("ids", "_hash"))
    ranges = placed.repartitionById(partitions, F.col("_at.range")).sortWithinPartitions("_at.place", "_hash", "doc_id")
    return ranges.select("doc_id", "ids")


class Index:
    """BM25 inverted index of one shard."""

    def __init__(self, documents: list[np.ndarray], idf: np.ndarray, mean_length: float) -> None:
        self.terms, weights = zip(*[term_weights(d, idf, mean_length) for d in documents], strict=True)
        every = np.concatenate(self.terms)
        # Numbers of 16 bits are sorted several times faster.
        order = np.argsort(every.astype(np.uint16) if len(idf) <= 1 << 16 else every, kind="stable")
        self.documents = np.repeat(np.arange(len(documents)), [len(t) for t in self.terms])[order]
        self.weights = np.concatenate(weights)[order]
        self.starts = np.searchsorted(every[order], np.arange(len(idf) + 1))
        # Lists of terms that many documents hold are kept as a weight for every document, which adds up faster.
        frequent = np.flatnonzero(np.diff(self.starts) * FREQUENT >= len(documents))
        self.row = np.full(len(idf), -1)
        self.row[frequent] = np.arange(len(frequent))
        self.full = np.zeros((len(frequent), len(documents)), dtype=np.float32)
        row = self.row[every[order]]
        self.full[row[row >= 0], self.documents[row >= 0]] = self.weights[row >= 0]
        self.unused = np.ones(len(documents), dtype=bool)

    def neighbours(self, seed: int) -> list[int]:
        """All unused documents that share a term with ``seed``, best first."""
        own = self.terms[seed]
        row = self.row[own]
        scores, rare = self.full[row[row >= 0]].sum(axis=0), own[row < 0]
        for start, end in zip(self.starts[rare], self.starts[rare + 1], strict=True):
            scores[self.documents[start:end]] += self.weights[start:end]
        scores *= self.unused
        best = np.argsort(-scores, kind="stable")
        return best[: np.count_nonzero(scores > 0)].tolist()


def _tail(pieces: list[tuple], sequence: int) -> tuple[list[tuple], int]:
    """Lay a last, partly filled sequence out in sequences whose lengths are powers of two."""
    left, cut, offset, size = sum(p[2] for p in pieces), [], 0, 0
    for document, start, length, _, _ in pieces:
        while length:
            if offset == size:
                sequence, offset, size = sequence + bool(cut), 0, 1 << (left.bit_length() - 1)
                left -= size
            take = min(length, size - offset)
            cut.append((document, start, take, sequence, offset))
            start, length, offset = start + take, length - take, offset + take
    return cut, sequence + bool(cut)


def pack(
    documents: list[np.ndarray], idf: np.ndarray, mean_length: float, sequence: int = 0, window: int = SEQUENCE_TOKENS
) -> tuple[list[tuple], int]:
    """Pieces (document, start, length, sequence, offset) of a shard, and the next free sequence number."""
    index = Index(documents, idf, mean_length)
    pieces: list[tuple] = []
    opened, offset, next_seed = 0, 0, 0
    # The document whose neighbours are wanted next, and those of the last one that are still unused.
    seed, candidates = None, []
    for _ in documents:
        if seed is not None:
            seed, candidates = None, index.neighbours(seed)[::-1]
        if candidates:
            current = candidates.pop()
        else:
            while not index.unused[next_seed]:
                next_seed += 1
            current = seed = next_seed
        index.unused[current] = False
        start, length = 0, len(documents[current])
        while start < length:
            take = min(length - start, window - offset)
            pieces.append((current, start, take, sequence, offset))
            start, offset = start + take, offset + take
            if offset == window:
                sequence, offset, opened = sequence + 1, 0, len(pieces)
                # What is left of a cut document is the next seed.
                seed, candidates = current if start < length else None, []
    tail, sequence = _tail(pieces[opened:], sequence)
    return pieces[:opened] + tail, sequence


def pack_documents(tokens: DataFrame, window: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pack a stored table of ``tokenised`` documents into sequences of at most ``window`` tokens.

    A row for each piece: doc_id, start, ids (its token ids), doc_tokens,
    sequence_id, offset. Every token lies in exactly one piece. All sequences
    have ``window`` tokens, but for the last of each shard, whose lengths are
    powers of two. A shard is a run of documents sorted by content, of bounded size.
    """
    idf, mean_length, total = corpus_statistics(tokens)
    statistics = tokens.sparkSession.sparkContext.broadcast((idf, mean_length))
    partitions = max(1, min(FEW_PARTITIONS, total // SHARD_TOKENS), -(-total // PARTITION_TOKENS))

    def packed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        idf, mean_length = statistics.value
        sequence = TaskContext.get().partitionId() << 32
        doc_ids, documents, size = [], [], 0

        def shard() -> pd.DataFrame:
            nonlocal sequence, doc_ids, documents, size
            pieces, sequence = pack(documents, idf, mean_length, sequence, window)
            rows = [
                (doc_ids[d], start, documents[d][start : start + n].tobytes(), len(documents[d]), s, offset)
                for d, start, n, s, offset in pieces
            ]
            doc_ids, documents, size = [], [], 0
            return frame_of(rows, ["doc_id", "start", "ids", "doc_tokens", "sequence_id", "offset"], "doc_id")

        for batch in batches:
            for doc_id, ids in zip(batch["doc_id"], batch["ids"], strict=True):
                doc_ids.append(None if pd.isna(doc_id) else int(doc_id))
                documents.append(np.frombuffer(ids, dtype="<u4"))
                size += len(documents[-1])
                if len(documents) == SHARD_DOCUMENTS or size >= SHARD_TOKENS:
                    yield shard()
        if documents:
            yield shard()

    schema = "doc_id long, start long, ids binary, doc_tokens long, sequence_id long, offset long"
    # Ids as text, since pandas has no large whole numbers beside nulls.
    named = tokens.select(F.col("doc_id").cast("string").alias("doc_id"), "ids")
    return sorted_by_content(named, idf, mean_length, partitions).mapInPandas(packed, schema)


def pack_texts(docs: DataFrame, tokenizer: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode and pack whole texts; null texts count as empty and have only the end token."""
    return pack_documents(stored(tokenised(docs, tokenizer, doc_id, text), "tokens"))
