"""Gradient-boosted regression trees for many rows with few features.

Features are replaced by bin numbers of one byte once, and a row keeps what the
trees so far have left of its label. Each level of a tree is one pass, in which
every partition sums up labels by node, feature and bin; the driver adds these
sums and picks the splits. Labels are whole multiples of a small unit, so the
sums are exact and the trees depend neither on partitions nor on the order of rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.ml import Model
from pyspark.ml.linalg import DenseVector, Vectors
from pyspark.ml.param import Param, Params
from pyspark.ml.param.shared import HasInputCols, HasPredictionCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

# Split points are chosen from about this many rows.
SAMPLE_ROWS = 1 << 16
MOST_BINS = 256
# What is left of the labels is stored anew after so many trees.
STORED_EVERY = 5

# Features and bins of a tree's splits, level by level, and the value of each leaf.
Tree = tuple[np.ndarray, np.ndarray, np.ndarray]


def split_points(values: np.ndarray, bins: int) -> np.ndarray:
    """At most ``bins - 1`` numbers that cut ``values`` into parts of about equal size."""
    found = np.unique(values)
    lower = found[:-1]
    if len(found) > bins:
        lower = np.unique(np.quantile(values, np.arange(1, bins) / bins, method="inverted_cdf"))
        lower = lower[lower < found[-1]]
    return lower / 2 + found[np.searchsorted(found, lower, "right")] / 2


def bin_numbers(columns: Sequence[np.ndarray], points: Sequence[np.ndarray]) -> np.ndarray:
    """A row of bytes for each feature: how many of its split points lie below each value."""
    if any(np.isnan(c).any() for c in columns):
        raise ValueError("a feature is missing in some rows")
    return np.array([np.searchsorted(p, c) for p, c in zip(points, columns, strict=True)], dtype=np.uint8)


def nodes(bins: np.ndarray, features: np.ndarray, cuts: np.ndarray, levels: int) -> np.ndarray:
    """The node that each row reaches after ``levels`` splits; values above a cut go right."""
    at, first = np.zeros(bins.shape[1], dtype=np.uint8), 0
    for level in range(levels):
        right = bins[features[first]] > cuts[first]
        for node in range(1, 1 << level):
            other = bins[features[first + node]] > cuts[first + node]
            right ^= (right ^ other) & (at == node)
        at, first = at * np.uint8(2) + right, first + (1 << level)
    return at


def without(left: np.ndarray, bins: np.ndarray, trees: Iterable[Tree]) -> np.ndarray:
    """What ``trees`` leave of the labels."""
    for features, cuts, values in trees:
        left = left - values[nodes(bins, features, cuts, len(values).bit_length() - 1)]
    return left


def level_sums(
    rows: Iterable[tuple[np.ndarray, np.ndarray]], trees: Sequence[Tree], features: np.ndarray, cuts: np.ndarray, level: int
) -> Iterator[np.ndarray]:
    """Numbers of rows and sums of labels, by node of the level, feature and bin."""
    sums, size = None, MOST_BINS << level
    for bins, left in rows:
        weights = without(left, bins, trees).astype(np.float64)
        start = nodes(bins, features, cuts, level).astype(np.intp) * MOST_BINS
        if sums is None:
            sums = np.zeros((2, len(bins), size))
        for i, own in enumerate(bins):
            at = start + own
            sums[0, i] += np.bincount(at, minlength=size)
            sums[1, i] += np.bincount(at, weights, minlength=size)
    if sums is not None:
        yield sums


def best_splits(sums: np.ndarray) -> tuple[np.ndarray, ...]:
    """Feature, cut and gain of each node's best split, and the mean label on both sides.

    ``sums`` is (2, features, nodes, bins). A node without a gain sends all rows left.
    """
    below = sums.cumsum(axis=3)
    (n_left, left), (n_all, total) = below, below[..., -1:]
    n_right, right = n_all - n_left, total - left
    means = left / np.maximum(n_left, 1), right / np.maximum(n_right, 1)
    gains = n_left * n_right / np.maximum(n_all, 1) * (means[0] - means[1]) ** 2
    by_node = gains.transpose(1, 0, 2).reshape(gains.shape[1], -1)
    best = by_node.argmax(axis=1)
    own, gain = np.arange(len(best)), by_node.max(axis=1)
    feature, cut = np.divmod(best, MOST_BINS)
    feature, cut = np.where(gain > 0, feature, 0), np.where(gain > 0, cut, MOST_BINS - 1)
    return feature, cut.astype(np.uint8), gain, np.stack([m[feature, own, cut] for m in means], axis=1)


class BoostedTreesModel(Model, HasInputCols, HasPredictionCol, DefaultParamsReadable, DefaultParamsWritable):
    """Fitted trees; a prediction is the sum of a row's leaf in each of them."""

    trees = Param(Params._dummy(), "trees", "split points by feature; features, cuts, gains and leaf values by tree")

    def _transform(self, dataset: DataFrame) -> DataFrame:
        found = self.getOrDefault("trees")
        points = [np.array(p) for p in found["points"]]
        trees = [
            (np.array(f), np.array(c, dtype=np.uint8), np.array(v))
            for f, c, v in zip(found["features"], found["cuts"], found["values"], strict=True)
        ]

        @F.pandas_udf("double")
        def predicted(rows: pd.DataFrame) -> pd.Series:
            bins = bin_numbers([rows[c].to_numpy(dtype=np.float64) for c in rows], points)
            return pd.Series(-without(np.zeros(len(rows)), bins, trees))

        inputs = [F.col(c).cast("double").alias(f"_{i}") for i, c in enumerate(self.getInputCols())]
        return dataset.withColumn(self.getPredictionCol(), predicted(F.struct(*inputs)))

    @property
    def featureImportances(self) -> DenseVector:
        """Each feature's share of the gains; every tree counts the same."""
        found, shares = self.getOrDefault("trees"), np.zeros(len(self.getInputCols()))
        for features, gains in zip(found["features"], found["gains"], strict=True):
            np.add.at(shares, features, np.array(gains) / (sum(gains) or 1))
        return Vectors.dense(shares / (shares.sum() or 1))

    @property
    def toDebugString(self) -> str:
        """All splits and leaves as text, a line for each tree."""
        found = self.getOrDefault("trees")
        lines = [f"{len(found['values'])} trees on {', '.join(self.getInputCols())}"]
        for features, cuts, values in zip(found["features"], found["cuts"], found["values"], strict=True):
            points = [found["points"][f][c] if c < MOST_BINS - 1 else None for f, c in zip(features, cuts, strict=True)]
            lines.append(f"features {features} above {points}: {values}")
        return "\n".join(lines)


@dataclass
class BinnedRows:
    """Training rows in a compact form: ``table`` holds (bins, labels) of many rows in each of its own.

    A label is a whole multiple of ``unit``.
    """

    table: DataFrame
    count: int
    points: list[np.ndarray]
    unit: float


def binned(train: DataFrame, features: Sequence[str], label: str, max_bins: int, seed: int) -> BinnedRows:
    """Choose split points from a sample of ``train``, a stored table, and number the bins of all rows by them."""
    inputs = [F.col(c).cast("double").alias(f"_{i}") for i, c in enumerate(features)]
    labels = F.col(label).cast("double").alias("_y")
    count, labelled, largest = train.select(labels).agg(F.count(F.lit(1)), F.count("_y"), F.max(F.abs("_y"))).first()
    if not count or labelled < count or not math.isfinite(largest):
        raise ValueError("boosting needs training rows, each with a finite label")
    # All columns together tell rows apart whose features are equal.
    share = int(min(1, SAMPLE_ROWS / count) * (1 << 30))
    chosen = F.pmod(F.xxhash64(F.lit(seed), *train.columns), F.lit(1 << 30)) < share
    sample = train.where(chosen).select(*inputs).toArrow()
    points = [split_points(c.to_numpy(), max_bins) for c in sample.columns]
    # Sums of all labels stay below 2 ** 53, up to which doubles hold every whole number.
    unit = 2.0 ** (math.frexp(largest)[1] - min(28, 50 - count.bit_length()))

    def compact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                *columns, own = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
                row = bin_numbers(columns, points).tobytes(), np.rint(own / unit).astype(np.int32).tobytes()
                yield pa.RecordBatch.from_arrays([pa.array([x], pa.binary()) for x in row], ["bins", "labels"])

    table = train.select(*inputs, labels).mapInArrow(compact, "bins binary, labels binary")
    return BinnedRows(table, count, points, unit)


@dataclass
class BoostedTrees:
    """Squared-error boosting. The first tree counts in full, later ones by the learning rate."""

    features: list[str]
    prediction: str
    trees: int
    learning_rate: float
    max_depth: int

    def setMaxIter(self, trees: int) -> BoostedTrees:
        self.trees = trees
        return self

    def fit(self, train: BinnedRows) -> BoostedTreesModel:
        width = len(self.features)

        def arrays(row: Row) -> tuple[np.ndarray, np.ndarray]:
            return np.frombuffer(row["bins"], np.uint8).reshape(width, -1), np.frombuffer(row["labels"], np.int32)

        rows = train.table.rdd.map(arrays).persist(StorageLevel.MEMORY_AND_DISK)
        before, recent = None, []
        found = {"points": [p.tolist() for p in train.points], "features": [], "cuts": [], "gains": [], "values": []}
        for number in range(self.trees):
            if len(recent) == STORED_EVERY:
                before, rows, recent = rows, _without(rows, recent).persist(StorageLevel.MEMORY_AND_DISK), []
            features, cuts, gains = np.zeros(0, dtype=np.intp), np.zeros(0, dtype=np.uint8), np.zeros(0)
            for level in range(self.max_depth):
                sums = _level_sums(rows, recent, features, cuts, level).reshape(2, width, 1 << level, MOST_BINS)
                feature, cut, gain, means = best_splits(sums)
                features, cuts, gains = np.append(features, feature), np.append(cuts, cut), np.append(gains, gain)
                if before is not None:
                    before.unpersist()
                    before = None
            values = np.rint(means.ravel() * (self.learning_rate if number else 1)).astype(np.int32)
            recent.append((features, cuts, values))
            tree = {"features": features, "cuts": cuts, "gains": gains, "values": values * train.unit}
            for name, numbers in tree.items():
                found[name].append(numbers.tolist())
        rows.unpersist()
        return BoostedTreesModel()._set(inputCols=self.features, predictionCol=self.prediction, trees=found)


def _without(rows: RDD, trees: list[Tree]) -> RDD:
    return rows.map(lambda row: (row[0], without(row[1], row[0], trees)))


def _level_sums(rows: RDD, trees: list[Tree], features: np.ndarray, cuts: np.ndarray, level: int) -> np.ndarray:
    return sum(rows.mapPartitions(lambda part: level_sums(part, trees, features, cuts, level)).collect())
