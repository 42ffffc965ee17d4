"""Seasonal form, drift, defence and fallback models against the same work done in pandas."""

from __future__ import annotations

import hashlib
import math
import os

import histories as h
import numpy as np
import pandas as pd
import pytest

from panelcast import catalog
from panelcast.plans import features
from panelcast.plans.models import BoostingParams


@pytest.fixture(scope="module")
def root(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="module")
def games(root):
    return h.with_form(h.latest_lines(h.ingested(root)), lag=1)


def split(rows):
    """(training rows, test rows) by the hash of the row id."""
    order = rows.row_id.map(lambda i: hashlib.md5(f"42:{i}".encode()).hexdigest())
    rows = rows.iloc[np.argsort(order.to_numpy())]
    cut = math.ceil(len(rows) / 5)
    return rows[cut:], rows[:cut]


def fitted(train, test, columns):
    def design(rows):
        return np.column_stack([np.ones(len(rows)), rows[columns].to_numpy(float)])

    terms = np.linalg.lstsq(design(train), train.PTS.to_numpy(float), rcond=None)[0]
    return terms, design(test) @ terms


def test_rolling_form_by_season(spark, root):
    logs = pd.read_parquet(f"{root}/game_logs.parquet")
    logs["date"] = logs.GAME_DATE.map(lambda d: pd.NaT if d is None else pd.Timestamp(d))
    logs = logs.sort_values(["date", "row_id"], na_position="last")
    expected = {"row_id": logs.row_id}
    for prefix, keys in (("", ["Player_ID"]), ("season", ["Player_ID", "season"])):
        for name, value in (("points", "PTS"), ("minutes", "MIN")):
            for n in (5, 10):
                column = f"{prefix}{name.capitalize() if prefix else name}Last{n}"
                grouped = logs.assign(_v=logs[value].astype(float)).groupby(keys)["_v"]
                expected[column] = grouped.transform(lambda v, n=n: v.rolling(n).apply(np.mean, raw=True))
    expected = pd.DataFrame(expected).set_index("row_id").sort_index()
    found = catalog.rolling_form_by_season(spark, root).toPandas().set_index("row_id").sort_index()
    assert len(found) == len(logs)
    np.testing.assert_allclose(found[expected.columns].to_numpy(float), expected.to_numpy(float), rtol=1e-9)
    assert (found.pointsLast5.notna() & found.seasonPointsLast5.isna()).any()


def test_feature_drift(spark, root, games):
    found = {(r["feature"], r["season"]): r for r in catalog.feature_drift_report(spark, root).collect()}
    seasons, columns = sorted(games.season.unique()), [*h.FEATURES, "PTS"]
    assert found.keys() == {(c, s) for c in columns for s in seasons[1:]}
    for before, now in zip(seasons, seasons[1:], strict=False):
        for column in columns:
            old, new = (games[games.season == s][column].dropna().to_numpy(float) for s in (before, now))
            row = found[column, now]
            assert (row["n_before"], row["n_now"]) == (len(old), len(new))
            assert (row["mean_before"], row["mean_now"]) == pytest.approx((old.mean(), new.mean()))
            old, new = np.sort(old.round(6)), np.sort(new.round(6))
            points = np.union1d(old, new)
            shares = [np.searchsorted(x, points, "right") / len(x) for x in (old, new)]
            # A value halfway between two roundings may go either way.
            assert row["distance"] == pytest.approx(np.abs(shares[0] - shares[1]).max(), abs=2 / min(len(old), len(new)))


def test_drift_of_small_tables(spark):
    rows = [("a", 1.0), ("a", 2.0), ("b", 2.0), ("b", 1.0), ("b", None), ("c", 5.0), ("d", None), ("e", -0.5)]
    found = features.feature_drift(spark.createDataFrame(rows, "season string, x double"), ["x"]).collect()
    assert {r["season"]: (r["n_before"], r["n_now"], r["mean_now"], r["distance"]) for r in found} == {
        "b": (2, 2, 1.5, 0.0),
        "c": (2, 1, 5.0, 1.0),
        "d": (1, 0, None, None),
        "e": (0, 1, -0.5, None),
    }


def test_opponent_defence(spark, root, games):
    known = games.dropna(subset=["date", "PTS", "MIN", "opponent"])
    rows = games.dropna(subset=["date", "PTS", "opponent", *h.FEATURES]).copy()
    teams, rates = dict(list(known.groupby("opponent"))), []
    for row in rows.itertuples():
        team = teams.get(row.opponent, known[:0])
        days = (row.date.normalize() - team.date.dt.normalize()).dt.days
        recent = team[(days >= 1) & (days <= 30)]
        rates.append(recent.PTS.sum() / recent.MIN.sum() if recent.MIN.sum() else np.nan)
    rows["rate"] = rates
    train, test = split(rows.dropna(subset=["rate"]))
    found = {r["model"]: r for r in catalog.opponent_defence_report(spark, root).collect()}
    assert sorted(found) == ["form", "form_and_defence"]
    for name, columns in (("form", h.FEATURES), ("form_and_defence", [*h.FEATURES, "rate"])):
        (terms, predicted), got = fitted(train, test, columns), found[name]
        assert (got["n_train"], got["n_test"]) == (len(train), len(test))
        assert got["rmse"] == pytest.approx(h.rmse(test.PTS, predicted))
        assert got["mae"] == pytest.approx(np.abs(test.PTS - predicted).mean())
        assert got["rate_coefficient"] == (None if name == "form" else pytest.approx(terms[-1], rel=1e-5))


def test_fallback_predictions(spark, root, games, scratch_dir):
    rows = games.copy()
    minutes = rows.MIN.astype(float)
    rows["_career"], rows["_min"] = rows.PTS.astype(float) / minutes.where(minutes != 0), minutes
    for name, value in (("careerPointsPerMinute", "_career"), ("careerMinutes", "_min")):
        rows[name] = rows.groupby("Player_ID")[value].transform(lambda v: v.expanding().mean().shift())
    train, test = split(rows.dropna(subset=["date", "PTS", "isHomeGame"]))
    career = ["careerPointsPerMinute", "careerMinutes", "isHomeGame"]
    kinds = {"full": h.FEATURES, "form": [*h.FEATURES[:3], "isHomeGame"], "career": career, "home": ["isHomeGame"]}
    expected = {}
    for name, columns in kinds.items():
        own = test.dropna(subset=columns)
        for row_id, value in zip(own.row_id, fitted(train.dropna(subset=columns), own, columns)[1], strict=True):
            expected.setdefault(row_id, (name, value))
    output = os.path.join(scratch_dir, "fallback")
    found = catalog.fallback_predictions(spark, root, output).collect()
    assert len(found) == len(test) == len(expected)
    assert {r["model"] for r in found} == set(kinds)
    for row in found:
        name, value = expected[row["row_id"]]
        assert (row["model"], row["predicted"]) == (name, pytest.approx(value, abs=1e-6))
    errors = {r["model"]: r for r in spark.read.parquet(f"{output}/errors").collect()}
    assert sum(r["n_test"] for r in errors.values()) == len(test)
    full = [r for r in found if r["model"] == "full"]
    assert errors["full"]["rmse"] == pytest.approx(h.rmse([r["actual"] for r in full], [r["predicted"] for r in full]))


def test_two_stage_comparison(spark, root):
    few = BoostingParams(trees=3)
    found = {r["model"]: r for r in catalog.two_stage_comparison(spark, root, few, few).collect()}
    assert sorted(found) == ["boosted", "linear", "two_stage"]
    assert len({(r["n_train"], r["n_test"]) for r in found.values()}) == 1
    assert all(0 < r["mae"] < r["rmse"] for r in found.values())
