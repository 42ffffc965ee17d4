"""Document fingerprints by context-triggered piecewise hashing.

A rolling hash over a few bytes ends a chunk wherever its low bits are all
ones, so chunks depend on the text around them and not on their position. Each
chunk gives one character of the signature. Signatures are kept for two block
sizes, and compared by edit distance where the block sizes agree.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from hashlib import sha256
from os.path import commonprefix
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.llm.common import frame_of, stored

WINDOW = 7
# The block size is chosen for signatures of half to all of this length; repeated passages can make longer ones.
SIGNATURE = 64
# Signatures of unrelated texts rarely have so many characters in a row in common.
COMMON_RUN = 4
_CHARACTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"
_PIECE = 1 << 20


def _ends(data: bytes, bits: int) -> np.ndarray:
    """Positions after which a chunk ends: the ``bits`` low bits of the rolling hash are ones."""
    mask, found = np.uint32((1 << bits) - 1), []
    for at in range(0, len(data) - WINDOW + 1, _PIECE):
        piece = np.frombuffer(data, dtype=np.uint8)[at : at + _PIECE + WINDOW - 1].astype(np.uint32)
        n = len(piece) - WINDOW + 1
        rolling = np.zeros(n, dtype=np.uint32)
        for k in range(WINDOW):
            rolling = rolling * np.uint32(0x01000193) + piece[k : k + n]
        rolling ^= rolling >> np.uint32(15)
        found.append(np.flatnonzero((rolling & mask) == mask) + at + WINDOW)
    return np.concatenate(found) if found else np.zeros(0, dtype=np.int64)


def _signature(data: bytes, ends: np.ndarray) -> str:
    """A character for each chunk."""
    cuts = [0, *ends.tolist()]
    chunks = [data[a:b] for a, b in zip(cuts, [*cuts[1:], len(data)], strict=True)]
    return "".join(_CHARACTERS[crc32(chunk) >> 26] for chunk in chunks if chunk)


def fingerprint(text: str | None) -> str:
    """``bits:signature:signature of twice the block size``; equal texts have equal ones. Null counts as empty."""
    data = (text or "").encode("utf-8", "surrogatepass")
    bits = max(1, (len(data) // SIGNATURE).bit_length())
    ends = _ends(data, bits)
    while bits > 1 and len(ends) < SIGNATURE // 2:
        bits -= 1
        ends = _ends(data, bits)
    return f"{bits}:{_signature(data, ends)}:{_signature(data, _ends(data, bits + 1))}"


def _common_subsequence(a: str, b: str) -> int:
    """Length of the longest common subsequence, a row of the table at a time as bits of one number."""
    # What both start or end with is common anyway.
    same = len(commonprefix([a, b]))
    a, b = a[same:][::-1], b[same:][::-1]
    ends = len(commonprefix([a, b]))
    a, b = a[ends:], b[ends:]
    places: dict[str, int] = {}
    for i, char in enumerate(a):
        places[char] = places.get(char, 0) | 1 << i
    full = (1 << len(a)) - 1
    row = full
    for char in b:
        matched = row & places.get(char, 0)
        row = ((row + matched) | (row - matched)) & full
    return same + ends + len(a) - row.bit_count()


def _signature_likeness(a: str, b: str) -> float:
    """1 less the edit distance (insertions and deletions) as a share of both lengths."""
    if a == b:
        return 1.0
    run = min(COMMON_RUN, len(a), len(b))
    runs = {b[i : i + run] for i in range(len(b) - run + 1)}
    if not run or runs.isdisjoint(a[i : i + run] for i in range(len(a) - run + 1)):
        return 0.0
    return 2 * _common_subsequence(a, b) / (len(a) + len(b))


def likeness(one: str, other: str) -> float:
    """Likeness of two fingerprints, 0 to 1; 0 where their block sizes are too far apart."""
    if one == other:
        return 1.0
    (bits, *a), (other_bits, *b) = one.split(":"), other.split(":")
    step = int(other_bits) - int(bits)
    pairs = {0: [(a[0], b[0]), (a[1], b[1])], 1: [(a[1], b[0])], -1: [(a[0], b[1])]}.get(step, [])
    return max((_signature_likeness(x, y) for x, y in pairs if x and y), default=0.0)


def edited(text: str, following: str) -> str:
    """``text`` with its last third replaced by as much of the start of ``following``."""
    third = len(text) // 3
    return text[: len(text) - third] + following[:third]


_RESULT = (
    "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
    "near_edited double, near_next double"
)


def _compared(doc_id, text: str, own: str, following: str, next_print: str) -> tuple:
    other = edited(text, following)
    changed = fingerprint(other)
    digest = sha256(other.encode("utf-8", "surrogatepass")).hexdigest()
    return (doc_id, len(text), digest, own, changed, likeness(own, changed), likeness(own, next_print))


def _neighbours(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Compare each document of a sorted partition with the next one; pass on the two at the edges."""
    part, before = TaskContext.get().partitionId(), None
    columns = [x.split()[0] for x in _RESULT.split(", ")] + ["part", "edge", "text"]
    for batch in batches:
        rows = []
        for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
            doc_id, own = None if pd.isna(doc_id) else int(doc_id), fingerprint(text)
            if before is None:
                rows.append((doc_id, None, None, own, None, None, None, part, "first", text))
            else:
                rows.append((*_compared(*before, text, own), part, None, None))
            before = (doc_id, text, own)
        yield frame_of(rows, columns, "doc_id", "n_chars")
    if before is not None:
        last = (before[0], None, None, before[2], None, None, None, part, "last", before[1])
        yield frame_of([last], columns, "doc_id", "n_chars")


def compare_neighbours(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprint every document and its edited text, and compare it with both that and the next document.

    The next document follows in descending order of id (null ids last, ties by
    text); after the last comes the first. The edited text takes its last third
    from there. Null texts count as empty.

    Documents are sorted into ranges and read in order, one at a time. Only
    the first and last of each range wait for a second step, which pairs them
    up.
    """
    source = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    ordered = source.repartitionByRange(F.desc_nulls_last("doc_id")).sortWithinPartitions(
        F.desc_nulls_last("doc_id"), "text"
    )
    schema = f"{_RESULT}, part int, edge string, text string"
    # As text, since pandas has no large whole numbers beside nulls.
    ordered = ordered.select(F.col("doc_id").cast("string").alias("doc_id"), "text")
    found = stored(ordered.mapInPandas(_neighbours, schema), "neighbours")

    firsts = found.where("edge = 'first'").select("part", F.col("text").alias("following"), F.col("fingerprint").alias("next"))
    parts = sorted(row["part"] for row in firsts.select("part").collect())
    links = [(p, parts[(bisect_left(parts, p) + 1) % len(parts)]) for p in parts]
    order = docs.sparkSession.createDataFrame(links, "part int, next_part int")
    lasts = found.where("edge = 'last'").select(F.col("doc_id").cast("string").alias("doc_id"), "text", "fingerprint", "part").join(order, "part")
    pairs = lasts.join(firsts.withColumnRenamed("part", "next_part"), "next_part")

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [
                _compared(None if pd.isna(r.doc_id) else int(r.doc_id), r.text, r.fingerprint, r.following, r.next)
                for r in batch.itertuples()
            ]
            yield frame_of(rows, [x.split()[0] for x in _RESULT.split(", ")], "doc_id")

    inner = found.where("edge is null").drop("part", "edge", "text")
    return inner.unionByName(pairs.mapInPandas(compare, _RESULT))
