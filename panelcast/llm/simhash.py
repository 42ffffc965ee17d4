"""Near-duplicate documents by SimHash, found with meet-in-the-middle ball hashing.

Two fingerprints within a distance d have a common neighbour within half of d
of each. So every distinct fingerprint is sent to all its variants within half
the distance, and those that meet at a variant are near duplicates.
"""

from __future__ import annotations

from itertools import combinations, islice

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from panelcast.llm.common import stored
from panelcast.llm.components import connected_components

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
SEED = 42
_PIECE = 1 << 16


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash of the word shingles of a text, repeats included.

    A bit is 1 if it is set in over half of the shingles' hashes. A text with
    fewer words than a shingle is one shingle; a text without words, or null, has
    fingerprint 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    length = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(islice(words, k, None) for k in range(length)), strict=False))
    ones, n = np.zeros(64, dtype=np.int64), 0
    while piece := [xxh64_intdigest(s, SEED) for s in islice(shingles, _PIECE)]:
        bits = np.unpackbits(np.array(piece, dtype="<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
        n += len(piece)
    return int(np.packbits(ones * 2 > n, bitorder="little").view("<u8")[0])


def simhash(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """``fingerprint`` of a text column, as a signed 64-bit number."""

    @F.pandas_udf("long")
    def hashed(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, shingle_words) for t in texts], dtype=np.uint64).view(np.int64))

    return hashed(text)


def _ball(radius: int) -> list[int]:
    """All 64-bit masks with at most ``radius`` bits set, as signed numbers."""
    masks = [sum(1 << b for b in bits) for n in range(radius + 1) for bits in combinations(range(64), n)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def near_links(fingerprints: DataFrame, column: str, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Links (a, b) between distinct fingerprints that connect all pairs within ``max_distance`` bits.

    At each variant, every fingerprint is linked to one within half the
    distance (rounded down). Whatever meets there is within the whole distance
    of it, so no link is wrong, and each pair in reach is connected through
    it. A variant is met by at most one ball of fingerprints, however many
    documents share them.
    """
    near = max_distance // 2
    masks = F.array(*map(F.lit, _ball(max_distance - near)))
    own = F.col(column).alias("a")
    variants = fingerprints.select(own).distinct().select("a", F.explode(masks).alias("mask"))
    variants = variants.select("a", F.col("a").bitwiseXOR(F.col("mask")).alias("variant"))
    ring = F.bit_count(F.col("a").bitwiseXOR(F.col("variant")))
    closest = F.min(F.struct(ring.alias("ring"), F.col("a").alias("b"))).over(Window.partitionBy("variant"))
    met = variants.select("a", closest.alias("closest")).select("a", "closest.ring", "closest.b")
    verified = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance
    return met.where((F.col("a") != F.col("b")) & (F.col("ring") <= near) & verified).select("a", "b").distinct()


def near_duplicates(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """One row per document: doc_id, fingerprint (signed), component_id.

    ``component_id`` is the smallest id reachable over links of at most
    ``max_distance`` differing bits, the document itself included. Null texts
    count as empty; documents without words are linked like any other. Null
    ids are never a component's id unless all its ids are null.
    """
    prints = stored(docs.select(F.col(doc_id).alias("doc_id"), simhash(F.col(text), shingle_words).alias("a")), "simhash")
    classes = stored(prints.groupBy("a").agg(F.min("doc_id").alias("first_id")), "simhash_classes")
    roots = connected_components(near_links(classes, "a", max_distance), "a", "b")
    rooted = classes.join(roots, classes["a"] == roots["node"], "left").select(
        "a", "first_id", F.coalesce("root", "a").alias("root")
    )
    first = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    members = stored(rooted.join(first, "root").select(F.col("a").alias("member"), "component_id"), "simhash_members")
    return prints.join(members, prints["a"] == members["member"]).select(
        "doc_id", F.col("a").alias("fingerprint"), "component_id"
    )


def keep_one_of_each(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One document of each near-duplicate component: that with the smallest id; its columns stay as they are.

    Null ids come after all others. Where an id has several texts, each is a
    document of its own; rows that repeat both id and text become one.
    """
    keys = [F.xxhash64(F.lit(seed), docs[doc_id], docs[text]) for seed in (1, 2)]
    row = F.struct(docs[doc_id].isNull().alias("no_id"), docs[doc_id].alias("id"), keys[0].alias("k1"), keys[1].alias("k2"))
    groups = near_duplicates(docs.select(row.alias("row"), docs[text].alias("text")), "row", "text")
    rows = groups.groupBy(F.col("doc_id.k1").alias("k1"), F.col("doc_id.k2").alias("k2")).agg(
        F.bool_and(F.col("doc_id") == F.col("component_id")).alias("first"), F.count(F.lit(1)).alias("n")
    )
    # Usually only the near duplicates, so that a small table meets the texts.
    others = stored(rows.where("not first or n > 1"), "simhash_others")
    same = (keys[0] == others["k1"]) & (keys[1] == others["k2"])
    repeated = docs.join(others.where("first"), same, "left_semi").dropDuplicates([doc_id, text])
    return docs.join(others, same, "left_anti").unionByName(repeated)
