"""Splits, least squares, boosting, the two-stage model and importance diagnostics."""

from __future__ import annotations

import hashlib
import math
import re

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from panelcast.operators import split
from panelcast.operators.split import approx_hash_split, exact_hash_split
from panelcast.plans import diagnostics, models

FEATURES = ["a", "b", "c"]


def _hash(seed, key) -> str:
    return hashlib.md5(f"{seed}:{key}".encode()).hexdigest()


@pytest.mark.parametrize("n", [1, 4, 5, 37, 2000])
def test_exact_split_takes_smallest_hashes(spark, n):
    keys = [i * 7919 + 3 for i in range(n)]
    df = spark.createDataFrame([(k,) for k in keys], "row_id bigint").repartition(3)
    got = {r.row_id: r.is_test for r in exact_hash_split(df, "row_id", 42, 0.2).collect()}
    n_test = math.ceil(0.2 * n)
    expected_test = set(sorted(keys, key=lambda k: _hash(42, k))[:n_test])
    assert set(got) == set(keys)
    assert {k for k, t in got.items() if t} == expected_test


def test_exact_split_narrows_a_large_boundary_bucket(spark, monkeypatch):
    monkeypatch.setattr(split, "PREFIX_DIGITS", 1)
    monkeypatch.setattr(split, "RANKED_ROWS", 3)
    keys = range(3000)
    got = exact_hash_split(spark.createDataFrame([(k,) for k in keys], "row_id bigint"), "row_id", 42, 0.2)
    expected = sorted(keys, key=lambda k: _hash(42, k))[:600]
    assert {r.row_id for r in got.where("is_test").collect()} == set(expected)
    assert got.count() == 3000


def test_exact_split_ignores_partitioning(spark):
    df = spark.createDataFrame([(i,) for i in range(500)], "row_id bigint")
    a = {r.row_id: r.is_test for r in exact_hash_split(df.repartition(1), "row_id").collect()}
    b = {r.row_id: r.is_test for r in exact_hash_split(df.repartition(9), "row_id").collect()}
    assert a == b


def test_approx_split_threshold(spark):
    df = spark.createDataFrame([(i,) for i in range(3000)], "row_id bigint")
    got = {r.row_id: r.is_test for r in approx_hash_split(df, "row_id", 42, 0.2).collect()}
    for k, t in got.items():
        assert t == (int(_hash(42, k)[:8], 16) < 858993459)
    share = sum(got.values()) / len(got)
    assert 0.17 < share < 0.23


def _linear_frame(spark, n=400, seed=0, noise=0.0):
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n, 3))
    y = 1.5 + x @ np.array([2.0, -3.0, 0.5]) + noise * rng.normal(size=n)
    pdf = pd.DataFrame(x, columns=FEATURES).assign(y=y, row_id=np.arange(n))
    return spark.createDataFrame(pdf), pdf


def test_linear_fit_matches_least_squares(spark):
    df, pdf = _linear_frame(spark, noise=0.7, seed=1)
    model = models.fit_linear(df, FEATURES, "y")
    terms = dict(models.linear_terms(model, FEATURES))
    X = np.column_stack([np.ones(len(pdf)), pdf[FEATURES].to_numpy()])
    beta, *_ = np.linalg.lstsq(X, pdf.y.to_numpy(), rcond=None)
    got = np.array([terms["intercept"], *[terms[f] for f in FEATURES]])
    assert np.allclose(got, beta, atol=1e-8)


def test_linear_fit_recovers_exact_relation(spark):
    df, _ = _linear_frame(spark, noise=0.0, seed=2)
    terms = dict(models.linear_terms(models.fit_linear(df, FEATURES, "y"), FEATURES))
    assert terms["intercept"] == pytest.approx(1.5, abs=1e-9)
    assert terms["b"] == pytest.approx(-3.0, abs=1e-9)


def test_linear_fit_stores_no_copy_of_its_rows(spark, monkeypatch):
    stored = []
    monkeypatch.setattr(models, "cut_lineage", lambda df: stored.append(df) or df)
    train = spark.range(50).selectExpr("id AS a", "id * id AS b", "id % 7 AS c", "2.0 * id + 1 AS y")
    terms = dict(models.linear_terms(models.fit_linear(train, FEATURES, "y"), FEATURES))
    assert terms["a"] == pytest.approx(2) and terms["intercept"] == pytest.approx(1)
    assert not stored


def test_training_partitions_are_worth_a_task():
    assert models.training_partitions(1_600_000, 7) == 32
    # However many rows there are, a partition stays small enough for a task.
    assert models.training_partitions(10**9, 7) >= 10**9 * 72 // models.TRAINING_PARTITION_BYTES


def test_coefficient_importance_ranks_absolute_values(spark):
    terms = spark.createDataFrame(
        [("intercept", 9.0), ("a", 2.0), ("b", -3.0), ("c", 0.5)], "term string, coefficient double"
    )
    got = [(r.feature, r.importance, r.rank) for r in diagnostics.coefficient_importance(terms).orderBy("rank").collect()]
    assert got == [("b", 3.0, 1), ("a", 2.0, 2), ("c", 0.5, 3)]


def _step_frame(spark, n=600, seed=3):
    rng = np.random.default_rng(seed)
    pdf = pd.DataFrame(rng.uniform(0, 1, size=(n, 3)), columns=FEATURES)
    pdf["y"] = np.where(pdf.a > 0.5, 10.0, 0.0) + np.where(pdf.b > 0.3, 3.0, 0.0)
    pdf["row_id"] = np.arange(n)
    return spark.createDataFrame(pdf)


SMALL = models.BoostingParams(trees=20, learning_rate=0.3, max_depth=3, seed=42)


def test_boosting_beats_least_squares_on_a_step(spark):
    df = _step_frame(spark)
    boosted = models.predict(models.fit_boosted(df, FEATURES, "y", SMALL), df)
    linear = models.predict(models.fit_linear(df, FEATURES, "y"), df)

    def rmse(scored):
        return scored.agg(F.sqrt(F.avg((F.col("y") - F.col("prediction")) ** 2))).first()[0]

    mean_rmse = df.agg(F.stddev_pop("y")).first()[0]
    assert rmse(boosted) < rmse(linear) < mean_rmse


def test_boosting_is_reproducible(spark):
    df = _step_frame(spark, seed=4)
    a = models.predict(models.fit_boosted(df, FEATURES, "y", SMALL), df).select("row_id", "prediction")
    b = models.predict(models.fit_boosted(df, FEATURES, "y", SMALL), df).select("row_id", "prediction")
    assert sorted(a.collect()) == sorted(b.collect())


def test_two_stage_product_and_reload(spark, scratch_dir):
    df = _step_frame(spark, seed=5).withColumn("m", F.col("b") * 30 + 5)
    model = models.fit_two_stage(df, ["a", "b"], "y", ["b", "c"], "m", SMALL)
    scored = models.predict_two_stage(model, df)
    for r in scored.select("rate_pred", "minutes_pred", "points_pred").collect():
        assert r.points_pred == pytest.approx(r.rate_pred * r.minutes_pred, rel=1e-12)
    path = f"{scratch_dir}/two_stage"
    model.save(path)
    again = models.predict_two_stage(models.TwoStageModel.load(path), df)
    diff = scored.select("row_id", F.col("points_pred").alias("p1")).join(
        again.select("row_id", F.col("points_pred").alias("p2")), "row_id"
    )
    assert diff.where(F.col("p1") != F.col("p2")).count() == 0


def test_permutation_importance_of_unused_feature_is_zero(spark):
    df = _step_frame(spark, seed=6).withColumn("y", F.when(F.col("a") > 0.5, 10.0).otherwise(0.0))
    stumps = models.BoostingParams(trees=3, learning_rate=0.5, max_depth=1, seed=42)
    model = models.fit_boosted(df, FEATURES, "y", stumps)
    used = model.stages[-1].featureImportances.toArray()
    assert used[0] > 0 and used[1] == 0 and used[2] == 0
    imp = {r.feature: r.importance for r in diagnostics.permutation_importance(model, df, FEATURES, "y", repeats=3).collect()}
    assert imp["b"] == 0.0 and imp["c"] == 0.0
    assert imp["a"] > 0.5


def test_permutation_importance_ranks_the_stronger_feature_first(spark):
    df = _step_frame(spark, seed=8)
    model = models.fit_boosted(df, FEATURES, "y", SMALL)
    ranked = diagnostics.permutation_importance(model, df, FEATURES, "y", repeats=3).orderBy("rank").collect()
    assert [r.feature for r in ranked][:2] == ["a", "b"]
    assert [r.rank for r in ranked] == [1, 2, 3]


def test_permutation_sends_each_recipient_once(spark, capsys):
    df = _step_frame(spark, seed=8)
    model = models.fit_linear(df, FEATURES, "y")
    diagnostics.permutation_importance(model, df, FEATURES, "y", repeats=3).explain()
    # Donors are copied for their ranks and for the counts behind these, and pairs for each feature.
    assert len(re.findall(r"\bGenerate explode", capsys.readouterr().out)) == 3


def test_calibration_bins_cover_all_rows(spark):
    rng = np.random.default_rng(7)
    pdf = pd.DataFrame({"predicted": rng.normal(size=1000), "actual": rng.normal(size=1000)})
    bins = diagnostics.calibration_bins(spark.createDataFrame(pdf)).orderBy("bin").toPandas()
    assert bins.rows.sum() == 1000
    assert list(bins.bin) == list(range(1, 11))
    assert (bins.max_predicted.to_numpy()[:-1] < bins.min_predicted.to_numpy()[1:]).all()
    assert all(abs(r - 100) <= 3 for r in bins.rows)


def test_case_study_without_rows_fails(spark):
    rows = spark.createDataFrame(
        [(1, 5, "A B", None, 3.0, 2.0)], "row_id bigint, PlayerId bigint, PlayerName string, GAME_DATE timestamp_ntz, actual double, predicted double"
    )
    with pytest.raises(ValueError, match="Nobody Here"):
        diagnostics.player_case_study(rows, "Nobody Here")
    got = diagnostics.player_case_study(rows, "A B").collect()
    assert got[0].extent == 3.0
