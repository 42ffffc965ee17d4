"""Periodic runs: stretches of text that repeat the same words over and over.

A run is a stretch of words with smallest period p, holding at least ``MIN_PERIODS``
periods and ``MIN_WORDS`` words, that can't be made longer. Any run covers two
neighbouring points of a grid whose spacing follows the period. So it is enough
to compare, for each period, every grid point with the word one period later,
and to extend what agrees in both directions. All grids together have about
n log n points.

How far two positions agree is found with a difference cover. Only suffixes that
start at covered positions are sorted; any two positions reach covered ones
together within a few words, which are compared directly. Most texts have no
long repeats, never get that far, and need no sorting.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import cached_property
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

MIN_WORDS, MIN_PERIODS = 24, 3
# Every number modulo MODULUS is a difference of two members of COVER.
MODULUS, COVER = 31, (1, 5, 11, 24, 25, 27)
# Words compared directly at least, so that only long repeats need the sorted suffixes.
COMPARED = 8
PAIRS_AT_ONCE = 1 << 20


def _shifts() -> np.ndarray:
    """For positions i and j modulo MODULUS, the least shift from COMPARED on that takes both into the cover."""
    covered = np.isin(np.arange(3 * MODULUS) % MODULUS, COVER)
    i, j, shift = np.ogrid[:MODULUS, :MODULUS, COMPARED : COMPARED + MODULUS]
    return COMPARED + np.argmax(covered[i + shift] & covered[j + shift], axis=2)


_SHIFTS = _shifts()


class Extensions:
    """How many words agree from any two positions of a sequence on."""

    def __init__(self, words: np.ndarray) -> None:
        # Words are numbered from 1; the padding agrees with none of them.
        self.n = len(words)
        self.words = np.append(words, np.zeros(MODULUS, words.dtype))

    def _agree(self, i: np.ndarray, j: np.ndarray, limit: np.ndarray | int) -> np.ndarray:
        """Number of words that agree from i and j on, at most ``limit``; j lies behind i."""
        same = np.zeros(len(i), dtype=np.int64)
        left = np.flatnonzero(np.broadcast_to(limit, len(i)) > 0)
        limit = np.broadcast_to(limit, len(i))
        while len(left):
            later = j[left] + same[left]
            good = self.words[i[left] + same[left]] == self.words[later]
            good &= later < self.n
            left = left[good]
            same[left] += 1
            left = left[same[left] < limit[left]]
        return same

    @cached_property
    def _sample(self) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
        """Place of each covered position, rank of each covered suffix, and range minima of common prefixes."""
        at = np.flatnonzero(np.isin(np.arange(self.n) % MODULUS, COVER))
        place = np.full(self.n + 1, -1)
        place[at] = np.arange(len(at))
        blocks = np.ascontiguousarray(self.words[at[:, None] + np.arange(MODULUS)].astype(">u4"))
        _, rank = np.unique(blocks.view(f"V{4 * MODULUS}").ravel(), return_inverse=True)
        ranks, length = [rank], MODULUS
        while rank.max() + 1 < len(at):
            # The position one block later is covered as well.
            behind = at + length
            after = np.where(behind < self.n, rank[place[np.minimum(behind, self.n)]], -1)
            _, rank = np.unique(rank * (len(at) + 1) + after + 1, return_inverse=True)
            ranks.append(rank)
            length *= 2
        order = at[np.argsort(rank)]
        first, second = np.minimum(order[:-1], order[1:]), np.maximum(order[:-1], order[1:])
        common = np.zeros(len(first), dtype=np.int64)
        for level in range(len(ranks) - 1, -1, -1):
            inside = np.flatnonzero(second + common < self.n)
            equal = ranks[level][place[first[inside] + common[inside]]] == ranks[level][place[second[inside] + common[inside]]]
            common[inside[equal]] += MODULUS << level
        common += self._agree(first + common, second + common, MODULUS)
        minima = [common]
        while 2 << (len(minima) - 1) <= len(common):
            half = 1 << (len(minima) - 1)
            minima.append(np.minimum(minima[-1][:-half], minima[-1][half:]))
        return place, rank, minima

    def common(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """Number of words that agree from each i and j on, where i < j."""
        shift = _SHIFTS[i % MODULUS, j % MODULUS]
        same = self._agree(i, j, shift)
        far = np.flatnonzero((same == shift) & (j + shift < self.n))
        if len(far):
            a, b = i[far] + shift[far], j[far] + shift[far]
            place, rank, minima = self._sample
            ends = np.sort([rank[place[a]], rank[place[b]]], axis=0)
            level = np.frexp(ends[1] - ends[0])[1] - 1
            least = np.empty(len(far), dtype=np.int64)
            for size in np.unique(level):
                own = np.flatnonzero(level == size)
                least[own] = np.minimum(minima[size][ends[0][own]], minima[size][ends[1][own] - (1 << size)])
            same[far] += least
        return same


def _grids(n: int, min_words: int, min_periods: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Grid points, their periods and their spacing, for all periods, a bounded number at a time."""
    periods = np.arange(1, n // min_periods + 1)
    # A run's words agree with those a period later over at least two spacings.
    spacing = np.maximum((min_periods - 1) * periods, min_words - periods) // 2
    points = (n - periods - 1) // spacing + 1
    ends = np.cumsum(points)
    cuts = (np.flatnonzero(np.diff(ends // PAIRS_AT_ONCE)) + 1).tolist() if ends[-1] >= PAIRS_AT_ONCE else []
    for start, end in zip([0, *cuts], [*cuts, len(periods)], strict=True):
        part = np.repeat(np.arange(start, end), points[start:end])
        place = np.arange(ends[start] - points[start], ends[end - 1]) - (ends - points)[part]
        yield place * spacing[part], periods[part], spacing[part]


def find_runs(words: np.ndarray, min_words: int = MIN_WORDS, min_periods: int = MIN_PERIODS) -> np.ndarray:
    """Rows (start, length, period) of every run of a sequence of word numbers from 1 on, by start, then period."""
    n, found = len(words), [np.zeros((0, 3), dtype=np.int64)]
    if n < min_words:
        return found[0]
    ahead, behind = Extensions(words), Extensions(words[::-1])
    for at, period, spacing in _grids(n, min_words, min_periods):
        near = np.flatnonzero(words[at] == words[at + period])
        at, period, spacing = at[near], period[near], spacing[near]
        forward = ahead.common(at, at + period)
        far = np.flatnonzero(forward >= spacing)
        if len(far):
            at, period, forward = at[far], period[far], forward[far]
            back = np.zeros(len(at), dtype=np.int64)
            inner = np.flatnonzero(at > 0)
            back[inner] = behind.common(n - at[inner] - period[inner], n - at[inner])
            length = back + forward + period
            long = length >= np.maximum(min_words, min_periods * period)
            found.append(np.column_stack([at - back, length, period])[long])
    runs = np.concatenate(found)
    # Multiples of a period fit the same stretch; the smallest one counts.
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    new = np.ones(len(runs), dtype=bool)
    new[1:] = (runs[1:, :2] != runs[:-1, :2]).any(axis=1)
    runs = runs[new]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _repeats(runs: np.ndarray, n: int) -> np.ndarray:
    """Whether each word lies in a run behind its first period."""
    edges = np.zeros(n + 1, dtype=np.int64)
    np.add.at(edges, runs[:, 0] + runs[:, 2], 1)
    np.subtract.at(edges, runs[:, 0] + runs[:, 1], 1)
    return np.cumsum(edges[:-1]) > 0


_RUN = T.StructType([T.StructField(name, T.LongType()) for name in ("start", "length", "period")])


@F.pandas_udf(T.StructType().add("runs", T.ArrayType(_RUN)).add("collapsed", T.StringType()))
def _runs_of(texts: pd.Series) -> pd.DataFrame:
    rows = []
    for text in texts:
        words = (text or "").encode("utf-8", "surrogatepass").split()
        numbers = defaultdict(count(1).__next__)
        runs = find_runs(np.fromiter(map(numbers.__getitem__, words), np.int64, len(words)))
        if len(runs):
            words = [words[i] for i in np.flatnonzero(~_repeats(runs, len(words)))]
        found = [{"start": s, "length": n, "period": p} for s, n, p in runs.tolist()]
        rows.append((found, b" ".join(words).decode("utf-8", "surrogatepass")))
    return pd.DataFrame(rows, columns=["runs", "collapsed"])


def periodic_runs(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: doc_id, runs, collapsed.

    ``runs`` lists (start, length, period) in words, by start, then period.
    ``collapsed`` is the text with the first period of each run only, its words
    joined by one space. Null and blank texts have no runs and collapse to an
    empty text; repeated rows each keep their own.
    """
    return docs.select(F.col(doc_id).alias("doc_id"), _runs_of(F.col(text)).alias("_r")).select(
        "doc_id", "_r.runs", "_r.collapsed"
    )
