"""Regression models of points, points per minute and minutes, on Spark ML.

* Ordinary least squares with intercept, no penalty and no scaling
  (``LinearRegression`` with the normal-equation solver: one distributed pass
  for the Gram matrix and a small solve on the driver).
* Squared-error gradient-boosted trees (:mod:`panelcast.plans.boosting`), one
  pass over binned rows for each level of a tree.
* The two-stage model multiplies a boosted rate model by a boosted minutes
  model fitted independently (and concurrently) on the same aligned rows.

Fits read their training rows as they are, some of them several times, so pass a
materialised table (see :func:`panelcast.session.cut_lineage`).
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.plans.boosting import BoostedTrees, binned
from panelcast.session import cut_lineage


@dataclass(frozen=True)
class BoostingParams:
    """Squared-error boosting settings, stated the way the points models define them."""

    trees: int = 200
    learning_rate: float = 0.05
    max_depth: int = 3
    seed: int = 42
    max_bins: int = 256

    def estimator(self, features: Sequence[str], prediction: str) -> BoostedTrees:
        return BoostedTrees(list(features), prediction, self.trees, self.learning_rate, self.max_depth)


POINTS_BOOSTING = BoostingParams(trees=200)
STAGE_BOOSTING = BoostingParams(trees=300)


# Training rows per partition while there are few partitions, and the most bytes of one beyond that.
TRAINING_PARTITION_ROWS = 50_000
FEW_PARTITIONS = 64
TRAINING_PARTITION_BYTES = 128 << 20


def training_partitions(rows: int, columns: int) -> int:
    """Partitions of a training table, by its size alone."""
    by_rows = min(FEW_PARTITIONS, math.ceil(rows / TRAINING_PARTITION_ROWS))
    return max(1, by_rows, math.ceil(rows * (8 * columns + 16) / TRAINING_PARTITION_BYTES))


def _as_doubles(train: DataFrame, features: Sequence[str], label: str) -> DataFrame:
    return train.select(*[F.col(c).cast("double").alias(c) for c in dict.fromkeys([*features, label])])


def fit_linear(train: DataFrame, features: Sequence[str], label: str, prediction: str = "prediction") -> PipelineModel:
    """Least squares with intercept on ``features``; returns assembler + model."""
    assembler = VectorAssembler(inputCols=list(features), outputCol="features", handleInvalid="error")
    lr = LinearRegression(
        featuresCol="features",
        labelCol=label,
        predictionCol=prediction,
        solver="normal",
        regParam=0.0,
        elasticNetParam=0.0,
        fitIntercept=True,
        standardization=False,
    )
    # Sums of products depend neither on the order nor on the partitions of the rows.
    return Pipeline(stages=[assembler, lr]).fit(_as_doubles(train, features, label))


def product_sums(rows: DataFrame, features: Sequence[str], label: str, by: str) -> dict[str, np.ndarray]:
    """For each value of ``by``, the sums of all products of 1, the features and the label.

    Sums of disjoint sets of rows add up, so one pass serves every least-squares
    fit on some of the groups. The driver gets one row for each group.
    """
    terms = [F.lit(1.0), *[F.col(c).cast("double") for c in [*features, label]]]
    pairs = [(i, j) for i in range(len(terms)) for j in range(i, len(terms))]
    sums = rows.groupBy(by).agg(*[F.sum(terms[i] * terms[j]).alias(f"_{i}_{j}") for i, j in pairs])
    found = {}
    for row in sums.collect():
        matrix = found[row[by]] = np.zeros((len(terms), len(terms)))
        for i, j in pairs:
            matrix[i, j] = matrix[j, i] = row[f"_{i}_{j}"]
    return found


def least_squares(sums: np.ndarray) -> list[float]:
    """Intercept and coefficients of the least-squares fit to rows with these ``product_sums``."""
    gram, label = sums[:-1, :-1], sums[:-1, -1]
    # Columns of equal size keep the solution accurate.
    scale = np.sqrt(np.maximum(np.diag(gram), 1e-300))
    solution, *_ = np.linalg.lstsq(gram / np.outer(scale, scale), label / scale, rcond=1e-13)
    return (solution / scale).tolist()


def linear_value(terms: Sequence, features: Sequence[Column]) -> Column:
    """Prediction of a linear model: ``terms`` are its intercept and coefficients, as numbers or columns."""
    products = [F.lit(t) * x if isinstance(t, float) else t * x for t, x in zip(terms[1:], features, strict=True)]
    return reduce(Column.__add__, products, F.lit(terms[0]) if isinstance(terms[0], float) else terms[0])


def fit_boosted(
    train: DataFrame,
    features: Sequence[str],
    label: str,
    params: BoostingParams = POINTS_BOOSTING,
    prediction: str = "prediction",
) -> PipelineModel:
    """Gradient-boosted regression trees on ``features``.

    Only the binned rows are stored, in a few bytes each.
    """
    rows = binned(train, features, label, params.max_bins, params.seed)
    partitions = training_partitions(rows.count, len(features) + 1)
    if partitions <= FEW_PARTITIONS:
        # Passes are short then, so that more tasks than cores only add to their time.
        partitions = min(partitions, train.sparkSession.sparkContext.defaultParallelism)
    rows.table = cut_lineage(rows.table).repartition(partitions)
    return PipelineModel([params.estimator(features, prediction).fit(rows)])


def predict(model: PipelineModel, rows: DataFrame, prediction: str = "prediction") -> DataFrame:
    """Score rows; input columns are kept, the feature vector is dropped."""
    scored = model.transform(rows)
    out = scored.drop("features")
    if prediction != "prediction" and "prediction" in out.columns:
        out = out.withColumnRenamed("prediction", prediction)
    return out


def linear_terms(model: PipelineModel, features: Sequence[str]) -> list[tuple[str, float]]:
    """(term, coefficient) pairs of a fitted linear pipeline, intercept first."""
    lr = model.stages[-1]
    return [("intercept", float(lr.intercept))] + [
        (f, float(c)) for f, c in zip(features, lr.coefficients.toArray())
    ]


def linear_coefficients(model: PipelineModel, features: Sequence[str], spark) -> DataFrame:
    """The fitted terms as a DataFrame (term, coefficient); seven rows for six features."""
    return spark.createDataFrame(linear_terms(model, features), "term string, coefficient double")


@dataclass
class TwoStageModel:
    """A rate model and a minutes model whose predictions multiply to points."""

    rate: PipelineModel
    minutes: PipelineModel

    def save(self, path: str) -> None:
        """Save both stages under ``path``, a new folder."""
        self.rate.write().save(f"{path}/rate")
        self.minutes.write().save(f"{path}/minutes")

    @staticmethod
    def load(path: str) -> TwoStageModel:
        return TwoStageModel(PipelineModel.load(f"{path}/rate"), PipelineModel.load(f"{path}/minutes"))


def fit_two_stage(
    train: DataFrame,
    rate_features: Sequence[str],
    rate_label: str,
    minutes_features: Sequence[str],
    minutes_label: str,
    params: BoostingParams = STAGE_BOOSTING,
) -> TwoStageModel:
    """Fit the rate and minutes stages independently on the same training rows.

    The two fits share nothing, and each boosting step is a chain of small
    jobs, so they are submitted from two threads and run side by side on the
    same cluster.
    """
    with ThreadPoolExecutor(max_workers=2) as pool:
        rate = pool.submit(fit_boosted, train, rate_features, rate_label, params, "rate_pred")
        minutes = pool.submit(fit_boosted, train, minutes_features, minutes_label, params, "minutes_pred")
        return TwoStageModel(rate.result(), minutes.result())


def predict_two_stage(model: TwoStageModel, rows: DataFrame) -> DataFrame:
    """Add rate_pred, minutes_pred and points_pred = rate_pred * minutes_pred (unclipped)."""
    with_rate = model.rate.transform(rows).drop("features")
    both = model.minutes.transform(with_rate).drop("features")
    return both.withColumn("points_pred", F.col("rate_pred") * F.col("minutes_pred"))
