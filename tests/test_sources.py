"""Landed CSV parsing, CSV export round trip, ingest and extract bookkeeping.

All rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest

from panelcast import schemas
from panelcast.sources import extracts, landed_csv

HEADER = landed_csv.HEADER


def _line(**over):
    fields = {
        "SEASON_ID": "22023", "Player_ID": "7", "Game_ID": "0022300001", "GAME_DATE": '"APR 14, 2024"',
        "MATCHUP": "AAA vs. BBB", "WL": "W", "MIN": "31", "FGM": "5", "FGA": "11", "FG_PCT": "0.455",
        "FG3M": "1", "FG3A": "3", "FG3_PCT": "0.333", "FTM": "2", "FTA": "2", "FT_PCT": "1.0",
        "OREB": "1", "DREB": "4", "REB": "5", "AST": "3", "STL": "1", "BLK": "0", "TOV": "2", "PF": "3",
        "PTS": "13", "PLUS_MINUS": "-4", "VIDEO_AVAILABLE": "1", "PlayerId": "7", "PlayerName": "Ann Example",
    }
    fields.update(over)
    return ",".join(fields[n] for n, _ in schemas.RAW_CSV_FIELDS)


def _lines(spark, texts):
    rows = [(100 + i, "raw/season=2023-24/playerGameLogs-001-01.csv", i + 1, t) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, schemas.LANDED_CSV)


def test_csv_lines_are_typed_or_quarantined(spark):
    texts = [
        HEADER,
        _line(),
        _line(PlayerName='"Doe, ""JJ"" Jr."', MIN="NaN", FG3_PCT=""),
        "",
        "   ",
        HEADER,
        _line(MIN="DNP"),
        _line() + ",",
        _line()[:40],
        _line(Game_ID="0" * 320),
        _line(PTS="12.5"),
    ]
    accepted, quarantined = landed_csv.parse_landed_csv(_lines(spark, texts))
    good = {r.line_id: r for r in accepted.collect()}
    bad = {r.line_id: r.reason for r in quarantined.collect()}
    assert sorted(good) == [101, 102, 109]
    assert good[101].GAME_DATE == "APR 14, 2024" and good[101].PTS == 13 and good[101].Game_ID == "0022300001"
    assert good[102].PlayerName == 'Doe, "JJ" Jr.'
    assert good[102].FG3_PCT is None and good[102].MIN != good[102].MIN
    assert len(good[109].Game_ID) == 320
    assert bad == {106: "bad_MIN", 107: "field_count_30", 108: bad[108], 110: "bad_PTS"}
    assert bad[108].startswith("field_count_") or bad[108] == "unbalanced_quote"
    assert list(accepted.columns) == landed_csv.ACCEPTED_COLUMNS


def _feature_rows(spark):
    base = {f.name: None for f in schemas.FEATURE_TABLE.fields}
    names = ["Plain Name", "Comma, Jr.", 'Nick "Q" Quote', "Trailing space ", "Ünïcode Ŋame", "line\nbreak"]
    rows = []
    for i, name in enumerate(names):
        r = dict(base)
        r.update(row_id=i, Player_ID=i, PlayerId=i, PlayerName=name, MIN=[1.0 / 3, float("nan"), None, 0.1, 1e-300, 2.5][i],
                 GAME_DATE=dt.datetime(2024, 4, 14), landed_at=dt.datetime(2024, 4, 15, 1, 2, 3, 456789),
                 pointsLast5=0.1 + 0.2, MATCHUP="AAA @ BBB\t", WL="" if i == 0 else "W")
        rows.append(tuple(r[f.name] for f in schemas.FEATURE_TABLE.fields))
    return spark.createDataFrame(rows, schemas.FEATURE_TABLE)


def _logs(spark, rows):
    out = []
    for row_id, extract_id, landed, season, player, game, pts in rows:
        r = {f.name: None for f in schemas.GAME_LOGS.fields}
        r.update(row_id=row_id, extract_id=extract_id, landed_at=landed, season=season, SEASON_ID="2" + season[:4],
                 Player_ID=player, Game_ID=game, PTS=pts, GAME_DATE="2024-01-0" + str(1 + row_id % 9))
        out.append(tuple(r[f.name] for f in schemas.GAME_LOGS.fields))
    return spark.createDataFrame(out, schemas.GAME_LOGS)


T1, T2 = dt.datetime(2024, 1, 10), dt.datetime(2024, 2, 10)


def test_ingest_and_current_extracts(spark):
    roster = spark.createDataFrame(
        [(1, "Ann Example ", "Ann", "Example", True), (2, "Bo Sample", "Bo", "Sample", False)], schemas.ROSTER
    )
    logs = _logs(spark, [
        (1, 10, T1, "2023-24", 1, "g1", 10),
        (2, 10, T1, "2023-24", 1, "g1", 10),
        (3, 11, T2, "2023-24", 1, "g1", 12),
        (4, 11, T2, "2023-24", 1, "g2", 8),
        (5, 12, T1, "2023-24", 2, "g1", 3),
        (6, 11, T2, "2023-24", 9, "g1", 1),
        (7, 13, T1, "2021-22", 1, "g0", 5),
    ])
    raw = extracts.ingest_game_logs(logs, roster).collect()
    assert sorted(r.row_id for r in raw) == [1, 2, 3, 4]
    assert {r.PlayerName for r in raw} == {"Ann Example "}
    current = sorted(r.row_id for r in extracts.current_extracts(logs).collect())
    assert current == [3, 4, 5, 6, 7]
    repeated = {(r.Player_ID, r.Game_ID): (r.lines, r.extracts, r.distinct_pts) for r in extracts.repeated_game_lines(logs).collect()}
    assert repeated == {(1, "g1"): (3, 2, 2)}


def test_ingest_gaps_report_last_attempt(spark):
    roster = spark.createDataFrame([(1, "A", "A", "A", True), (2, "B", "B", "B", True)], schemas.ROSTER)
    logs = _logs(spark, [(1, 10, T1, "2022-23", 1, "g", 1), (2, 11, T1, "2023-24", 1, "g", 1), (3, 12, T1, "2024-25", 1, "g", 1)])
    fetch = spark.createDataFrame(
        [
            (1, 2, "2022-23", T1, "error", 429, "Traceback (most recent call last):\n  made up for the test", None),
            (2, 2, "2022-23", T2, "error", None, "timeout", None),
            (3, 2, "2023-24", T1, "ok", 200, None, None),
        ],
        schemas.FETCH_LOG,
    )
    gaps = {(r.player_id, r.season): r for r in extracts.ingest_gaps(roster, logs, fetch).collect()}
    assert set(gaps) == {(2, "2022-23"), (2, "2023-24"), (2, "2024-25")}
    first = gaps[(2, "2022-23")]
    assert (first.attempts, first.errors, first.last_status, first.last_http_status, first.last_error) == (2, 2, "error", None, "timeout")
    assert gaps[(2, "2024-25")].attempts == 0 and gaps[(2, "2024-25")].last_status is None


@pytest.mark.parametrize("name,expected", [("  Two  Spaces ", "Two  Spaces"), ("Tab\t", "Tab")])
def test_shared_names_strip_outer_space(spark, name, expected):
    roster = spark.createDataFrame([(1, name, None, "x", True), (2, expected, None, "y", False)], schemas.ROSTER)
    got = extracts.shared_player_names(roster).collect()
    assert [(r.name, r.players, list(r.player_ids)) for r in got] == [(expected, 2, [1, 2])]
