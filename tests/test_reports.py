"""The linear points model end to end against NumPy least squares on the reference SQL's rows."""

from __future__ import annotations

import os

import duckdb
import numpy as np
import pytest

from panelcast import catalog, schemas
from panelcast.sql import statements


def _reference(root: str):
    con = duckdb.connect()
    for t in ("game_logs", "roster"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    rows = con.execute(statements()["complete_model_rows"]).fetchdf()
    split = con.execute(statements()["holdout_split"]).fetchdf()
    return rows.merge(split[["row_id", "is_test"]], on="row_id")


@pytest.fixture(scope="module")
def reference(data_root):
    root = os.path.join(data_root, "sf0.001")
    data = _reference(root)
    train = data[~data.is_test]
    X = np.column_stack([np.ones(len(train)), train[schemas.POINTS_FEATURES].to_numpy(float)])
    beta, *_ = np.linalg.lstsq(X, train.PTS.to_numpy(float), rcond=None)
    test = data[data.is_test].copy()
    Xt = np.column_stack([np.ones(len(test)), test[schemas.POINTS_FEATURES].to_numpy(float)])
    test["predicted"] = Xt @ beta
    return root, data, beta, test


def _rmse(a, b) -> float:
    return float(np.sqrt(np.mean((np.asarray(a, float) - np.asarray(b, float)) ** 2)))


def test_two_stage_errors_beat_training_means(spark, data_root):
    root = os.path.join(data_root, "sf0.001")
    aligned = catalog.aligned_two_stage_rows(spark, root).toPandas()
    preds = catalog.two_stage_predictions(spark, root).toPandas()
    train = aligned[~aligned.is_test]
    assert len(preds) == int(aligned.is_test.sum())
    assert np.allclose(preds.points_pred, preds.rate_pred * preds.minutes_pred, rtol=1e-12)
    for actual, predicted, label in [("PTS", "points_pred", "PTS"), ("pointsPerMinute", "rate_pred", "pointsPerMinute"), ("MIN", "minutes_pred", "MIN")]:
        baseline = _rmse(preds[actual], np.full(len(preds), train[label].mean()))
        assert _rmse(preds[actual], preds[predicted]) < baseline, actual
    errors = catalog.error_decomposition(spark, root).first()
    assert errors.rmse_points == pytest.approx(_rmse(preds.PTS, preds.points_pred), rel=1e-9)
