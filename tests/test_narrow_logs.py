"""Features of game logs that hold only the columns that features are made of."""

from __future__ import annotations

from panelcast import schemas
from panelcast.plans import features, reports
from panelcast.sources import extracts


def _log(spark):
    """Made-up lines: two players, 30 games each, every game landed twice."""
    rows = [
        dict(
            row_id=1000 * player + 2 * game + copy, extract_id=copy, season="2023-24", Player_ID=player, PlayerId=player,
            PlayerName=f"Player {player}", Game_ID=str(game), GAME_DATE=f"2024-01-{game + 1:02d}",
            MATCHUP=f"AAA {'@' if game % 3 else 'vs.'} {'BBB' if game % 2 else 'CCC'}",
            MIN=20.0 + (7 * game + player) % 11, FGA=game % 9, PTS=(5 * game + player) % 23 + copy,
        )
        for player in (1, 2) for game in range(30) for copy in (0, 1)
    ]
    rows = [[row.get(c) for c in schemas.RAW_LOG.names] for row in rows]
    return spark.createDataFrame(rows, schemas.RAW_LOG)


def test_features_of_measured_columns_are_those_of_whole_lines(spark):
    raw = _log(spark)
    narrow = extracts.latest_game_lines(raw, schemas.MEASURED_COLUMNS)
    assert narrow.columns == schemas.MEASURED_COLUMNS
    whole = features.feature_table(extracts.latest_game_lines(raw))
    for most in (10, 100):
        table = features.feature_table(narrow, whole=most)
        assert set(table.columns) == {*schemas.MEASURED_COLUMNS, *dict(schemas.FEATURE_FIELDS)}
        assert sorted(table.collect()) == sorted(whole.select(*table.columns).collect())


def test_forecast_of_measured_columns(spark):
    raw = _log(spark)
    narrow = reports.next_game_forecast(extracts.latest_game_lines(raw, schemas.MEASURED_COLUMNS)).collect()
    assert len(narrow) == 4
    assert sorted(narrow) == sorted(reports.next_game_forecast(extracts.latest_game_lines(raw)).collect())
