"""Backtests, forecasts and reports against the same work done in pandas."""

from __future__ import annotations

import csv
import hashlib
import math
import os
import re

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
    return h.latest_lines(h.ingested(root))


def test_season_backtest(spark, root, games):
    rows = h.with_form(games, lag=1).dropna(subset=["date", "PTS", *h.FEATURES])
    found = {r["season"]: r for r in catalog.season_backtest(spark, root, BoostingParams(trees=3)).collect()}
    assert sorted(found) == sorted(rows.season.unique())[1:]
    for season, got in found.items():
        train, test = rows[rows.season < season], rows[rows.season == season]
        predicted = h.design(test) @ h.fit(train)
        assert (got["n_train"], got["n_test"]) == (len(train), len(test))
        assert got["form_rmse"] == pytest.approx(h.rmse(test.PTS, test.pointsLast10))
        assert got["linear_rmse"] == pytest.approx(h.rmse(test.PTS, predicted))
        assert got["linear_mae"] == pytest.approx(np.abs(test.PTS - predicted).mean())
        assert 0 < got["boosted_mae"] < got["boosted_rmse"]


def test_next_game_forecast(spark, root, games):
    past = h.with_form(games, lag=1).dropna(subset=["date", "PTS", *h.FEATURES])
    terms, now = h.fit(past), h.with_form(games, lag=0)
    dated = now[now.date.notna()].sort_values(["date", "row_id"])
    form = dated.drop_duplicates("Player_ID", keep="last").set_index("Player_ID")
    expected = {}
    for row in dated[dated.opponent.notna()].drop_duplicates(["Player_ID", "opponent"], keep="last").itertuples():
        own = form.loc[row.Player_ID]
        x = [own.pointsLast10, own.minutesLast10, own.pointsPerMinuteLast10, row.pointsVsOpponentLast3, row.minutesVsOpponentLast3]
        if not np.isnan(x).any():
            expected[row.Player_ID, row.opponent] = (own.PlayerName, own.date, *(terms @ [1, *x, home] for home in (1, 0)))
    found = {(r["PlayerId"], r["opponentTeamAbbreviation"]): r for r in catalog.next_game_forecast(spark, root).collect()}
    assert found.keys() == expected.keys() and len(found) > 100
    for key, (name, date, home, away) in expected.items():
        got = found[key]
        assert (got["PlayerName"], got["last_game_date"]) == (name, date)
        assert (got["points_home"], got["points_away"]) == pytest.approx((home, away))


def test_other_measures(spark, root):
    logs = h.ingested(root)
    found = {r["measure"]: r for r in catalog.other_measures_report(spark, root, ["REB", "PTS", "REB"]).collect()}
    assert sorted(found) == ["PTS", "REB"]
    for measure, got in found.items():
        rows = h.with_form(logs, lag=1, measure=measure).dropna(subset=[measure, *h.FEATURES])
        order = rows.row_id.map(lambda i: hashlib.md5(f"42:{i}".encode()).hexdigest())
        rows = rows.iloc[np.argsort(order.to_numpy())]
        cut = math.ceil(len(rows) / 5)
        test, train = rows[:cut], rows[cut:]
        predicted = h.design(test) @ h.fit(train, measure)
        assert (got["n_train"], got["n_test"]) == (len(train), len(test))
        assert got["rmse"] == pytest.approx(h.rmse(test[measure], predicted))
        assert got["mae"] == pytest.approx(np.abs(test[measure] - predicted).mean())
        assert got["mean_rmse"] == pytest.approx(h.rmse(test[measure], np.full(len(test), train[measure].mean())))
    with pytest.raises(ValueError, match="NO_SUCH"):
        catalog.other_measures_report(spark, root, ["NO_SUCH"])


def test_minutes_volatility(spark, root):
    std = catalog.lagged_rolling_std(spark, root).toPandas()
    logs = pd.read_parquet(f"{root}/game_logs.parquet")[["row_id", "season"]].merge(std, on="row_id")
    names = pd.read_parquet(f"{root}/roster.parquet").set_index("player_id").full_name
    found = {(r["Player_ID"], r["season"]): r for r in catalog.minutes_volatility_report(spark, root).collect()}
    groups = dict(list(logs.groupby(["Player_ID", "season"])))
    assert found.keys() == groups.keys()
    for key, group in groups.items():
        got, values = found[key], group.minutesStdLast5.dropna().to_numpy()
        assert (got["PlayerName"], got["lines"], got["measured"]) == (names.get(key[0]), len(group), len(values))
        statistics = [got[f"{n}_std"] for n in ("mean", "min", "q1", "median", "q3", "max")]
        if len(values):
            assert statistics == pytest.approx([values.mean(), *np.quantile(values, [0, 0.25, 0.5, 0.75, 1])])
        else:
            assert statistics == [None] * 6


def test_quartiles_of_many_and_repeated_values(spark):
    rng = np.random.default_rng(4)
    groups = {"a": rng.normal(0, 50, 700), "b": rng.integers(0, 3, 101) / 3, "c": np.array([2.5]), "d": np.array([-1.0, 4])}
    rows = [(k, float(v)) for k, values in groups.items() for v in values] + [("a", None), ("e", None)]
    found = features.exact_quartiles(spark.createDataFrame(rows, "k string, x double"), ["k"], "x").collect()
    assert {r["k"] for r in found} == set(groups)
    for row in found:
        assert list(row)[1:] == pytest.approx(np.quantile(groups[row["k"]], [0.25, 0.5, 0.75]))


def test_refetch_plan(spark, root):
    lines = pd.read_parquet(f"{root}/landed_csv.parquet")
    accepted = {r["line_id"] for r in catalog.parse_landed_csv(spark, root).select("line_id").collect()}
    header, units = lines.line[lines.line_no == 1].iloc[0], {}
    for row in lines.itertuples():
        fields = next(csv.reader([row.line]), [])
        if row.line_no > 1 and row.line != header and row.line.strip() and len(fields) > 1 and re.fullmatch(r"-?\d+", fields[1]):
            unit = units.setdefault((int(fields[1]), re.search("season=([^/]*)", row.path)[1]), [0, 0])
            unit[0] += 1
            unit[1] += row.line_id not in accepted
    expected = set()
    for gap in catalog.ingest_gaps(spark, root).collect():
        key = gap["player_id"], gap["season"]
        every, bad = units.get(key, (0, 0))
        if bad:
            expected.add((*key, "damaged", bad))
        elif not every and gap["attempts"] == 0:
            expected.add((*key, "never_requested", 0))
        elif not every and gap["last_status"] == "error":
            expected.add((*key, "failed", 0))
    assert set(map(tuple, catalog.refetch_plan(spark, root).collect())) == expected
    assert {row[2] for row in expected} >= {"damaged", "failed"}
