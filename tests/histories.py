"""Form features worked out in pandas, game by game, to hold the jobs against."""

from __future__ import annotations

import numpy as np
import pandas as pd

SEASONS = ("2022-23", "2023-24", "2024-25")
FEATURES = [
    "pointsLast10",
    "minutesLast10",
    "pointsPerMinuteLast10",
    "pointsVsOpponentLast3",
    "minutesVsOpponentLast3",
    "isHomeGame",
]


def opponent(matchup):
    if matchup is None:
        return None
    mark = "vs." if "vs." in matchup else "@"
    return matchup.split(mark)[-1].strip()


def ingested(root: str) -> pd.DataFrame:
    """Lines of active players in the usual seasons, with parsed dates and the game's context."""
    logs = pd.read_parquet(f"{root}/game_logs.parquet")
    roster = pd.read_parquet(f"{root}/roster.parquet")
    active = roster[roster.is_active].set_index("player_id").full_name
    logs = logs[logs.season.isin(SEASONS) & logs.Player_ID.isin(active.index)].copy()
    logs["PlayerName"] = logs.Player_ID.map(active)
    logs["date"] = logs.GAME_DATE.map(lambda d: pd.NaT if d is None else pd.Timestamp(d))
    logs["opponent"] = logs.MATCHUP.map(opponent)
    logs["isHomeGame"] = logs.MATCHUP.map(lambda m: np.nan if m is None else float("vs" in m))
    return logs


def latest_lines(logs: pd.DataFrame) -> pd.DataFrame:
    return logs.sort_values(["landed_at", "extract_id", "row_id"]).drop_duplicates(["Player_ID", "Game_ID"], keep="last")


def with_form(logs: pd.DataFrame, lag: int, measure: str = "PTS") -> pd.DataFrame:
    """All windows of the feature table for ``measure``, ending ``lag`` games before each game."""
    out = logs.sort_values(["date", "row_id"], na_position="last").copy()
    points, minutes = out[measure].astype(float), out.MIN.astype(float)
    rate = points / minutes.where(minutes != 0)
    out["_rate"] = rate.where(minutes != 0, np.where(points > 0, 0.0, np.nan)).where(points.notna() & minutes.notna())
    out["_points"], out["_minutes"] = points, minutes

    def mean(keys, value, n):
        return out.groupby(keys)[value].transform(lambda v: v.shift(lag).rolling(n).apply(np.mean, raw=True))

    for n in (5, 10):
        out[f"pointsLast{n}"] = mean("Player_ID", "_points", n)
        out[f"minutesLast{n}"] = mean("Player_ID", "_minutes", n)
        out[f"pointsPerMinuteLast{n}"] = mean("Player_ID", "_rate", n)
    out["pointsVsOpponentLast3"] = mean(["Player_ID", "opponent"], "_points", 3)
    out["minutesVsOpponentLast3"] = mean(["Player_ID", "opponent"], "_minutes", 3)
    return out


def fit(rows: pd.DataFrame, label: str = "PTS") -> np.ndarray:
    return np.linalg.lstsq(design(rows), rows[label].to_numpy(float), rcond=None)[0]


def design(rows: pd.DataFrame) -> np.ndarray:
    return np.column_stack([np.ones(len(rows)), rows[FEATURES].to_numpy(float)])


def rmse(a, b) -> float:
    return float(np.sqrt(np.mean((np.asarray(a, float) - np.asarray(b, float)) ** 2)))
