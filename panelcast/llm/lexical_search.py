"""Ranked lexical search: the best documents for each of a set of items.

Documents are indexed in shards of bounded size. A shard has a posting list for
each term of the items, in compressed blocks, and the largest frequency and
shortest document of each block are kept beside it. Searching a shard follows
Block-Max MaxScore: bounds of whole lists tell which lists are essential, that is,
which could take a document into the result by themselves together. Only these
are read in full. For the documents found there, block maxima of the other lists
rule out most, and only blocks that hold one of the rest are unpacked.

All results are exact: a document is dropped only if it can't reach the result.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import repeat
from math import floor, log

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast.llm.common import stored

SHARD_DOCUMENTS, SHARD_TERMS = 1 << 14, 1 << 22
BLOCK = 128
# Items are searched together up to this size of their texts.
ITEM_BYTES = 1 << 23
MERGED_AT_ONCE = 64
# Score of a term: weight * SCALE * tf / (1000 * tf + 8 * m), m being 10 to 100 for a document of average length.
SCALE = 10**9
# Stands for a missing document id, and so comes last among equals.
_NO_ID = (1 << 63) - 1
_INDEX = (
    "doc_ids binary, lengths binary, filled long, total long, terms array<int>, found array<int>, "
    "first binary, last binary, most binary, shortest binary, width binary, packed binary"
)


def _letter(byte: int) -> int:
    """A-Z in lower case, other letters, digits and bytes beyond ASCII as they are, the rest as a space."""
    if 0x41 <= byte <= 0x5A:
        return byte + 0x20
    return byte if byte >= 0x80 or 0x30 <= byte <= 0x39 or 0x61 <= byte <= 0x7A else 0x20


_LETTERS = bytes(map(_letter, range(256)))


def terms_of(text: str | None) -> list[bytes]:
    """Runs of digits, letters and characters beyond ASCII, with A-Z in lower case."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_LETTERS).split()


def term_weight(documents: int, found: int) -> int:
    """Weight of a term that ``found`` of ``documents`` hold."""
    return floor(1000 * log((2 * documents + 2) / (2 * found + 1)))


def _packed(values: np.ndarray, width: int) -> np.ndarray:
    return values.astype(f"<u{width}").view(np.uint8).reshape(-1, width)


def index_row(doc_ids: list[int], lengths: list[int], terms: list[np.ndarray]) -> tuple:
    """A shard's index, as a row of ``_INDEX``; ``terms`` holds each document's term numbers, repeats included."""
    owner = np.repeat(np.arange(len(terms)), [len(t) for t in terms])
    keys, times = np.unique(np.concatenate(terms).astype(np.int64) << 32 | owner, return_counts=True)
    term, document = keys >> 32, keys & 0xFFFFFFFF
    own, start, found = np.unique(term, return_index=True, return_counts=True)
    place = np.arange(len(keys)) - np.repeat(start, found)
    opens = np.flatnonzero(place % BLOCK == 0)
    block = np.cumsum(place % BLOCK == 0) - 1
    size = np.diff(np.append(opens, len(keys)))
    count = np.array(lengths)
    if len(opens):
        first, last = document[opens], document[opens + size - 1]
        most, shortest = np.maximum.reduceat(times, opens), np.minimum.reduceat(count[document], opens)
    else:
        first = last = most = shortest = opens
    largest = np.maximum(last - first, most)
    width = np.where(largest < 1 << 8, 1, np.where(largest < 1 << 16, 2, 4))
    begins = np.cumsum(2 * size * width) - 2 * size * width
    packed = np.zeros(int((2 * size * width).sum()), dtype=np.uint8)
    for w in (1, 2, 4):
        chosen = np.flatnonzero(width[block] == w)
        at = begins[block[chosen], None] + (place[chosen] % BLOCK)[:, None] * w + np.arange(w)
        packed[at] = _packed((document - first[block])[chosen], w)
        packed[at + size[block[chosen], None] * w] = _packed(times[chosen], w)
    four = [x.astype("<u4").tobytes() for x in (first, last, most, shortest)]
    return (
        np.array(doc_ids, dtype="<i8").tobytes(),
        count.astype("<u4").tobytes(),
        int(np.count_nonzero(count)),
        int(count.sum()),
        own,
        found,
        *four,
        width.astype(np.uint8).tobytes(),
        packed.tobytes(),
    )


class Shard:
    """An index row, ready to be searched, with the corpus's numbers of documents and terms."""

    def __init__(self, row, documents: int, total: int) -> None:
        self.doc_ids = np.frombuffer(row.doc_ids, "<i8")
        self.norm = 10 + (90 * np.frombuffer(row.lengths, "<u4").astype(np.int64) * documents) // max(total, 1)
        self.terms, found = np.asarray(row.terms, dtype=np.int64), np.asarray(row.found, dtype=np.int64)
        self.first, self.last, self.most, shortest = (
            np.frombuffer(x, "<u4").astype(np.int64) for x in (row.first, row.last, row.most, row.shortest)
        )
        self.least_norm = 10 + (90 * shortest * documents) // max(total, 1)
        self.width = np.frombuffer(row.width, np.uint8).astype(np.int64)
        blocks = -(-found // BLOCK)
        self.ends = np.cumsum(blocks)
        self.starts = self.ends - blocks
        self.size = np.full(len(self.first), BLOCK)
        self.size[self.ends - 1] = found - (blocks - 1) * BLOCK
        self.begins = np.cumsum(2 * self.size * self.width) - 2 * self.size * self.width
        self.packed = np.append(np.frombuffer(row.packed, np.uint8), np.zeros(8 * BLOCK, np.uint8))
        self.best = self._share(self.most, self.least_norm)

    @staticmethod
    def _share(times: np.ndarray, norm: np.ndarray) -> np.ndarray:
        return SCALE * times // (1000 * times + 8 * norm)

    def unpack(self, blocks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Documents of the given blocks of one list, and what the term is worth in each at weight 1."""
        documents, times = [], []
        for width in (1, 2, 4):
            own = blocks[self.width[blocks] == width]
            if len(own):
                size, begins = self.size[own], self.begins[own]
                inside, reach = np.arange(BLOCK) < size[:, None], np.arange(BLOCK * width)
                offset = self.packed[begins[:, None] + reach].view(f"<u{width}")
                often = self.packed[(begins + size * width)[:, None] + reach].view(f"<u{width}")
                documents.append((self.first[own, None] + offset)[inside])
                times.append(often[inside].astype(np.int64))
        found = np.concatenate(documents)
        return found, self._share(np.concatenate(times), self.norm[found])

    def search(self, terms: np.ndarray, weights: np.ndarray, k: int, least: int = 1) -> tuple[np.ndarray, np.ndarray]:
        """(document ids, scores) of all that may be among the ``k`` best, given that ``least`` is needed."""
        at = np.minimum(np.searchsorted(self.terms, terms), max(len(self.terms) - 1, 0))
        here = np.flatnonzero(self.terms[at] == terms) if len(self.terms) else at[:0]
        at, weights = at[here], weights[here]
        bounds = weights * np.array([self.best[self.starts[t] : self.ends[t]].max() for t in at], dtype=np.int64)
        order = np.argsort(-bounds, kind="stable")
        at, weights = at[order], weights[order]
        rest = np.append(np.cumsum(bounds[order][::-1])[::-1], 0)
        scores = np.zeros(len(self.doc_ids), dtype=np.int64)

        def needed(some: np.ndarray) -> int:
            """The score of the k-th best so far, which can only rise."""
            return max(least, int(np.partition(some, -k)[-k])) if len(some) >= k else least

        essential = 0
        while essential < len(at) and rest[essential] >= least:
            term = at[essential]
            found, shares = self.unpack(np.arange(self.starts[term], self.ends[term]))
            scores[found] += weights[essential] * shares
            essential += 1
            if essential & (essential - 1) == 0:
                least = needed(scores)
        left = np.flatnonzero(scores)
        for i in range(essential, len(at)):
            least = needed(scores[left])
            left = left[scores[left] + rest[i] >= least]
            blocks = np.arange(self.starts[at[i]], self.ends[at[i]])
            block = np.minimum(np.searchsorted(self.last[blocks], left), len(blocks) - 1) + blocks[0]
            inside = (self.first[block] <= left) & (left <= self.last[block])
            most = scores[left] + np.where(inside, weights[i] * self.best[block], 0) + rest[i + 1]
            good = most >= least
            left, wanted = left[good], np.unique(block[good & inside])
            if len(wanted):
                found, shares = self.unpack(wanted)
                scores[found] += weights[i] * shares
        left = left[scores[left] >= needed(scores[left])]
        return self.doc_ids[left], scores[left]


def _best(doc_ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((doc_ids, -scores))[:k]
    return doc_ids[order], scores[order]


def index_documents(docs: DataFrame, numbers: dict[bytes, int], doc_id: str, text: str) -> DataFrame:
    """Index of all documents by the terms that ``numbers`` numbers: a row for each shard."""
    shared = docs.sparkSession.sparkContext.broadcast(numbers)

    def indexed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        number = shared.value.get
        doc_ids, lengths, terms, size = [], [], [], 0
        columns = [field.split()[0] for field in _INDEX.split(", ")]
        for batch in batches:
            for own_id, own_text in zip(batch["doc_id"].tolist(), batch["text"], strict=True):
                words = terms_of(own_text)
                known = np.fromiter(map(number, words, repeat(-1)), np.int32, len(words))
                doc_ids.append(own_id)
                lengths.append(len(words))
                terms.append(known[known >= 0])
                size += len(words)
                if len(doc_ids) == SHARD_DOCUMENTS or size >= SHARD_TERMS:
                    yield pd.DataFrame([index_row(doc_ids, lengths, terms)], columns=columns)
                    doc_ids, lengths, terms, size = [], [], [], 0
        if doc_ids:
            yield pd.DataFrame([index_row(doc_ids, lengths, terms)], columns=columns)

    rows = docs.select(F.coalesce(F.col(doc_id).cast("long"), F.lit(_NO_ID)).alias("doc_id"), F.col(text).alias("text"))
    return rows.mapInPandas(indexed, _INDEX)


def _search_block(docs: DataFrame, items: dict, k: int, doc_id: str, text: str) -> DataFrame:
    """(item, rank, doc_id, score) for items given as their number and set of terms."""
    numbers = {term: i for i, term in enumerate(sorted(set().union(*items.values())))}
    index = stored(index_documents(docs, numbers, doc_id, text), "lexical_index")
    sums = index.agg(F.coalesce(F.sum("filled"), F.lit(0)), F.coalesce(F.sum("total"), F.lit(0))).first()
    holding = index.select(F.explode(F.arrays_zip("terms", "found")).alias("t")).groupBy("t.terms")
    weights = np.zeros(len(numbers), dtype=np.int64)
    for row in holding.agg(F.sum("t.found").alias("n")).collect():
        weights[row["terms"]] = term_weight(sums[0], row["n"])
    queries = []
    for item, terms in items.items():
        own = np.array(sorted(numbers[t] for t in terms), dtype=np.int64)
        own = own[weights[own] > 0]
        queries.append((item, own, weights[own]))
    shared = docs.sparkSession.sparkContext.broadcast((queries, *sums))

    def searched(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        queries, documents, total = shared.value
        none = np.zeros(0, dtype=np.int64)
        best = {item: (none, none) for item, _, _ in queries}
        for batch in batches:
            for row in batch.itertuples():
                shard = Shard(row, documents, total)
                for item, terms, weight in queries:
                    doc_ids, scores = best[item]
                    least = int(scores[-1]) if len(scores) == k else 1
                    more = shard.search(terms, weight, k, least)
                    if len(more[0]):
                        best[item] = _best(np.append(doc_ids, more[0]), np.append(scores, more[1]), k)
        for item, (doc_ids, scores) in best.items():
            yield pd.DataFrame({"item": item, "doc_id": doc_ids, "score": scores})

    found = index.mapInPandas(searched, "item long, doc_id long, score long")
    found = found.withColumn("part", F.spark_partition_id() % MERGED_AT_ONCE)
    for keys in (["item", "part"], ["item"]):
        order = Window.partitionBy(*keys).orderBy(F.desc("score"), "doc_id")
        found = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return found.select("item", "rank", F.when(F.col("doc_id") != _NO_ID, F.col("doc_id")).alias("doc_id"), "score")


def search_documents(
    docs: DataFrame,
    items: DataFrame,
    k: int = 10,
    doc_id: str = "doc_id",
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
) -> DataFrame:
    """The ``k`` best documents for each item: (item_id, rank, doc_id, score), ties to the smaller id.

    Rows of ``items`` with the same id are one item with all their terms. Null
    texts have no terms, and items that share no term with a document no row.
    Documents with a null id come last among equals. Items are searched in
    groups of bounded size, one index for each group.
    """
    spark = docs.sparkSession
    rows = items.select(F.col(item_id).alias("item_id"), F.col(item_text).alias("text"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    groups, item_type = -(-size // ITEM_BYTES), rows.schema["item_id"].dataType.simpleString()
    results = []
    for group in range(groups):
        terms: dict = {}
        for row in rows.where(F.pmod(F.xxhash64("item_id"), F.lit(groups)) == group).toLocalIterator():
            terms.setdefault(row["item_id"], set()).update(terms_of(row["text"]))
        names = [item for item, own in terms.items() if own]
        if names:
            found = _search_block(docs, {i: terms[name] for i, name in enumerate(names)}, k, doc_id, text)
            named = spark.createDataFrame(list(enumerate(names)), f"item long, item_id {item_type}")
            results.append(found.join(named, "item"))
    if not results:
        return spark.createDataFrame([], f"item_id {item_type}, rank int, doc_id long, score long")
    return reduce(DataFrame.unionByName, results).select("item_id", "rank", "doc_id", "score")
