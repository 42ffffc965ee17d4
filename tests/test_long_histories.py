"""Players of any number of games get the same features, and those with few games a single shuffle."""

from __future__ import annotations

import random

import pytest

from panelcast import schemas
from panelcast.plans import features


@pytest.fixture(scope="module")
def log(spark):
    rng, rows = random.Random(7), []
    for player, games in ((1, 40), (2, 3), (3, 12), (None, 9), (4, 1)):
        for _ in range(games):
            row = dict.fromkeys(schemas.RAW_LOG.names)
            day = rng.choice([None, *[f"2023-01-{d:02d}" for d in range(1, 20)]])
            match = rng.choice([None, "AAA vs. BBB", "AAA @ CCC"])
            row |= {"row_id": len(rows) * 7, "PlayerId": player, "GAME_DATE": day, "MATCHUP": match}
            row |= {"PTS": rng.choice([None, 0, 9, 20]), "MIN": rng.choice([None, 0.0, 12.0, 30.0]), "FGA": rng.randrange(9)}
            rows.append(tuple(row.values()))
    return spark.createDataFrame(rows, schemas.RAW_LOG).repartition(3)


def _rows(df):
    def plain(v):
        return f"{v:.9g}" if isinstance(v, float) else v

    return {r["row_id"]: {k: plain(v) for k, v in r.asDict().items()} for r in df.collect()}


@pytest.mark.parametrize("whole", [0, 10])
def test_histories_spread_over_tasks_get_equal_features(spark, log, whole):
    for lag in (0, 1):
        found = _rows(features.feature_table(log, lag, whole=whole, block=13))
        assert len(found) == log.count() and found == _rows(features.feature_table(log, lag))
    found = _rows(features.two_stage_history(log, "PlayerId", whole=whole, block=13))
    assert len(found) == log.count() and found == _rows(features.two_stage_history(log, "PlayerId"))
    assert _rows(features.career_means(log, "PlayerId", whole=whole)) == _rows(features.career_means(log, "PlayerId"))


def test_short_histories_are_shuffled_once(spark, log):
    stored = features.cut_lineage(log)
    for table in (features.feature_table(stored), features.two_stage_history(stored, "PlayerId")):
        plan = table._jdf.queryExecution().executedPlan().toString()
        assert plan.count("Exchange hashpartitioning") == 1


def test_aligned_rows_hold_what_the_stages_read(spark, log):
    rows = features.aligned_rows(features.two_stage_history(log, "PlayerId"))
    read = {*schemas.RATE_FEATURES, schemas.RATE_LABEL, *schemas.MINUTES_FEATURES, schemas.MINUTES_LABEL}
    assert set(rows.columns) == {"row_id", "PlayerId", "PTS", *read}
