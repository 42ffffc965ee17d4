"""Rules that raw game-log lines must satisfy before the feature and model jobs use them.

Each rule is a boolean column expression; :func:`broken_rules` returns one row
per (line, rule broken). Clean lines produce no rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.functions.columns import is_valid_game_date

# 'X vs. Y' or 'X @ Y' with three upper-case letters on each side.
MATCHUP_PATTERN = r"^[A-Z]{3} (vs\.|@) [A-Z]{3}$"


def rule_columns(known_player: Column) -> dict[str, Column]:
    """Rule name -> expression that is true when a line breaks the rule."""
    matchup = F.regexp_replace(F.col("MATCHUP"), r"^\s+|\s+$", "")
    minutes = F.col("MIN")
    points = F.col("PTS")
    return {
        "bad_date": ~F.coalesce(is_valid_game_date("GAME_DATE"), F.lit(False)),
        "bad_matchup": F.col("MATCHUP").isNull() | ~matchup.rlike(MATCHUP_PATTERN),
        "bad_minutes": minutes.isNull() | F.isnan(minutes) | (minutes < 0),
        "bad_points": points.isNull() | (points < 0),
        "points_without_minutes": F.coalesce((minutes == 0) & (points > 0), F.lit(False)),
        "unknown_player": ~known_player,
    }


def broken_rules(game_logs: DataFrame, roster: DataFrame) -> DataFrame:
    """One row (row_id, Player_ID, rule) per rule a game-log line breaks."""
    ids = roster.select(F.col("player_id").alias("Player_ID")).distinct().withColumn("_known", F.lit(True))
    checked = game_logs.join(ids, "Player_ID", "left")
    rules = rule_columns(F.coalesce(F.col("_known"), F.lit(False)))
    flags = F.array(*[F.when(expr, F.lit(name)) for name, expr in rules.items()])
    return checked.select(
        "row_id", "Player_ID", F.explode(F.filter(flags, lambda r: r.isNotNull())).alias("rule")
    )
