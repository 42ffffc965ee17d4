"""Boosted trees against a search of all splits, and what a fit stores and reads."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from panelcast.plans import boosting, models


def _grown(x: np.ndarray, y: np.ndarray, levels: int) -> np.ndarray:
    """Fitted values of one tree that takes the best of all splits at each node."""
    best = None
    for column in x.T if levels else ():
        for value in np.unique(column)[:-1]:
            low = column <= value
            error = sum(((part - part.mean()) ** 2).sum() for part in (y[low], y[~low]))
            if best is None or error < best[0] - 1e-9:
                best = error, low
    fitted = np.full(len(y), y.mean())
    if best is not None:
        for side in (best[1], ~best[1]):
            fitted[side] = _grown(x[side], y[side], levels - 1)
    return fitted


def test_trees_take_the_best_splits(spark):
    rng = np.random.default_rng(3)
    x, y = rng.integers(0, 40, size=(300, 3)).astype(float), rng.normal(size=300)
    rows = pd.DataFrame(x, columns=list("abc")).assign(y=y, row_id=range(300))
    model = models.fit_boosted(spark.createDataFrame(rows), list("abc"), "y", models.BoostingParams(7, 0.3, 3))
    found = models.predict(model, spark.createDataFrame(rows)).orderBy("row_id").toPandas()["prediction"]
    expected = _grown(x, y, 3)
    for _ in range(6):
        expected = expected + 0.3 * _grown(x, y - expected, 3)
    np.testing.assert_allclose(found, expected, atol=1e-6)


def test_fit_stores_a_few_bytes_a_row_and_reads_them_once_a_level(spark, monkeypatch):
    stored, cut = [], models.cut_lineage
    monkeypatch.setattr(models, "cut_lineage", lambda df: stored.append(cut(df)) or stored[-1])
    rows = cut(spark.range(3000).select("id", F.rand(1).alias("a"), F.rand(2).alias("b"), F.rand(3).alias("y")))
    context, jobs = spark.sparkContext, []
    for trees in (2, 12):
        context.setJobGroup(f"fit-{trees}", "")
        models.fit_boosted(rows, ["a", "b"], "y", models.BoostingParams(trees))
        jobs.append(len(context.statusTracker().getJobIdsForGroup(f"fit-{trees}")))
    context.setLocalProperty("spark.jobGroup.id", None)
    assert jobs[1] - jobs[0] == 10 * 3
    sizes = stored[0].select(F.sum(sum(F.length(c) for c in stored[0].columns))).first()
    assert sizes[0] == 3000 * (2 + 4)


def test_missing_values_are_an_error(spark):
    rows = spark.createDataFrame([(1.0, 2.0), (None, 3.0)], "a double, y double")
    with pytest.raises(Exception, match="missing"):
        models.fit_boosted(rows, ["a"], "y", models.BoostingParams(1))
    with pytest.raises(ValueError, match="label"):
        models.fit_boosted(rows, ["y"], "a", models.BoostingParams(1))


def test_split_points_cut_into_equal_parts():
    values = np.arange(100_000.0)
    sizes = np.bincount(np.searchsorted(boosting.split_points(values, 256), values))
    assert len(sizes) == 256 and np.ptp(sizes) <= 1
