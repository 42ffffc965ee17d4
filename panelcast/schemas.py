"""Explicit schemas of the landed tables and of the derived tables.

Landed data is never read with inferred types: every reader passes one of
these schemas so that a malformed file fails or quarantines instead of
silently changing a column type.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Box-score columns of one game line, in the order the statistics source returns them.
BOX_SCORE_FIELDS: list[tuple[str, object]] = [
    ("SEASON_ID", StringType()),
    ("Player_ID", LongType()),
    ("Game_ID", StringType()),
    ("GAME_DATE", StringType()),
    ("MATCHUP", StringType()),
    ("WL", StringType()),
    ("MIN", DoubleType()),
    ("FGM", LongType()),
    ("FGA", LongType()),
    ("FG_PCT", DoubleType()),
    ("FG3M", LongType()),
    ("FG3A", LongType()),
    ("FG3_PCT", DoubleType()),
    ("FTM", LongType()),
    ("FTA", LongType()),
    ("FT_PCT", DoubleType()),
    ("OREB", LongType()),
    ("DREB", LongType()),
    ("REB", LongType()),
    ("AST", LongType()),
    ("STL", LongType()),
    ("BLK", LongType()),
    ("TOV", LongType()),
    ("PF", LongType()),
    ("PTS", LongType()),
    ("PLUS_MINUS", LongType()),
    ("VIDEO_AVAILABLE", IntegerType()),
]

LANDING_FIELDS: list[tuple[str, object]] = [
    ("row_id", LongType()),
    ("extract_id", LongType()),
    ("landed_at", TimestampNTZType()),
    ("season", StringType()),
]

GAME_LOGS = StructType([StructField(n, t, True) for n, t in LANDING_FIELDS + BOX_SCORE_FIELDS])
GAME_LOG_COLUMNS = [f.name for f in GAME_LOGS.fields]

ROSTER = StructType(
    [
        StructField("player_id", LongType(), True),
        StructField("full_name", StringType(), True),
        StructField("first_name", StringType(), True),
        StructField("last_name", StringType(), True),
        StructField("is_active", BooleanType(), True),
    ]
)

FETCH_LOG = StructType(
    [
        StructField("attempt_id", LongType(), True),
        StructField("player_id", LongType(), True),
        StructField("season", StringType(), True),
        StructField("requested_at", TimestampNTZType(), True),
        StructField("status", StringType(), True),
        StructField("http_status", IntegerType(), True),
        StructField("error", StringType(), True),
        StructField("extract_id", LongType(), True),
    ]
)

LANDED_CSV = StructType(
    [
        StructField("line_id", LongType(), True),
        StructField("path", StringType(), True),
        StructField("line_no", LongType(), True),
        StructField("line", StringType(), True),
    ]
)

# The 29 fields of a raw-log CSV file: the box score plus the stamped player.
RAW_CSV_FIELDS: list[tuple[str, object]] = BOX_SCORE_FIELDS + [
    ("PlayerId", LongType()),
    ("PlayerName", StringType()),
]
RAW_CSV = StructType([StructField(n, t, True) for n, t in RAW_CSV_FIELDS])

# Ingested raw log: game-log lines stamped with the roster player.
RAW_LOG = StructType(
    GAME_LOGS.fields
    + [StructField("PlayerId", LongType(), True), StructField("PlayerName", StringType(), True)]
)

# The twelve columns the feature table adds to the raw log, in order.
FEATURE_FIELDS: list[tuple[str, object]] = [
    ("isHomeGame", IntegerType()),
    ("opponentTeamAbbreviation", StringType()),
    ("pointsLast5", DoubleType()),
    ("minutesLast5", DoubleType()),
    ("pointsLast10", DoubleType()),
    ("minutesLast10", DoubleType()),
    ("pointsPerMinute", DoubleType()),
    ("pointsPerMinuteLast5", DoubleType()),
    ("pointsPerMinuteLast10", DoubleType()),
    ("pointsVsOpponentLast3", DoubleType()),
    ("minutesVsOpponentLast3", DoubleType()),
    ("pointsNextGame", DoubleType()),
]


def _with_parsed_date(schema: StructType) -> StructType:
    return StructType(
        [
            StructField(f.name, TimestampNTZType(), True) if f.name == "GAME_DATE" else f
            for f in schema.fields
        ]
    )


FEATURE_TABLE = StructType(
    _with_parsed_date(RAW_LOG).fields
    + [StructField(n, t, True) for n, t in FEATURE_FIELDS]
)
FEATURE_TABLE_COLUMNS = [f.name for f in FEATURE_TABLE.fields]

# Columns of the raw log that form, features and models are made of.
MEASURED_COLUMNS = ["row_id", "PlayerId", "PlayerName", "season", "GAME_DATE", "MATCHUP", "MIN", "FGA", "PTS"]

# Features of the points models, in model order, and their label.
POINTS_FEATURES = [
    "pointsLast10",
    "minutesLast10",
    "pointsPerMinuteLast10",
    "pointsVsOpponentLast3",
    "minutesVsOpponentLast3",
    "isHomeGame",
]
POINTS_LABEL = "PTS"

# Features of the two stages of the rate x minutes model, in model order.
RATE_FEATURES = [
    "ewmPointsPerMinute",
    "ewmUsagePerMinute",
    "ewmMinutes",
    "careerPointsPerMinute",
    "isHomeGame",
]
RATE_LABEL = "pointsPerMinute"
MINUTES_FEATURES = ["ewmMinutes", "minutesStdLast5", "careerMinutes", "isHomeGame"]
MINUTES_LABEL = "MIN"

DEFAULT_SEASONS = ("2022-23", "2023-24", "2024-25")
