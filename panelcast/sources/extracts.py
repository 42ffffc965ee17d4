"""Ingest of landed per-player season extracts, and bookkeeping over them.

The fetcher lands one extract per request of one (player, season). These jobs
turn the landed lines into the raw game-log table and report what landed,
what failed and what was fetched twice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast import schemas
from panelcast.functions.columns import parse_game_date
from panelcast.sources.landed_csv import player_of_line, season_of_path


def active_roster(roster: DataFrame) -> DataFrame:
    """Active players with id and name, exactly as the roster stores them."""
    return roster.where(F.col("is_active")).select("player_id", "full_name")


def attach_player(game_logs: DataFrame, roster: DataFrame) -> DataFrame:
    """Stamp each game-log line with its roster player's id and name.

    Lines whose Player_ID is not in the roster are dropped; repeated lines all
    stay. The roster is a dimension table: the optimizer broadcasts it when
    its measured size is below the broadcast threshold and shuffles otherwise.
    """
    players = roster.select(F.col("player_id").alias("PlayerId"), F.col("full_name").alias("PlayerName"))
    return game_logs.join(players, game_logs["Player_ID"] == players["PlayerId"], "inner")


def ingest_game_logs(
    game_logs: DataFrame,
    roster: DataFrame,
    seasons: Sequence[str] = schemas.DEFAULT_SEASONS,
) -> DataFrame:
    """Raw game-log table: lines of the requested seasons for active roster players.

    The season filter is pushed to the scan, so a landing zone partitioned by
    season reads only the requested partitions. Nothing is de-duplicated.
    """
    wanted = game_logs.where(F.col("season").isin(list(seasons)))
    stamped = attach_player(wanted, active_roster(roster))
    return stamped.select(*schemas.GAME_LOG_COLUMNS, "PlayerId", "PlayerName")


def read_raw_log(spark, path: str) -> DataFrame:
    """Read a raw log that was written partitioned by season, columns in table order."""
    cols = [f.name for f in schemas.RAW_LOG.fields]
    return spark.read.schema(schemas.RAW_LOG).parquet(path).select(*cols)


def latest_game_lines(raw: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One line per player and game: the one that landed last (ties to the larger extract, then row id).

    The line passes through whole, nulls included, or with ``columns`` only. Spark
    can't tell which fields of a line are read later, so name them where few are.
    Lines are aggregated, not ranked, so a busy player is reduced before the shuffle.
    """
    last = F.max_by(F.struct(*(columns or raw.columns)), F.struct("landed_at", "extract_id", "row_id"))
    return raw.groupBy(F.col("PlayerId").alias("_player"), F.col("Game_ID").alias("_game")).agg(
        last.alias("_line")
    ).select("_line.*")


def ingest_gaps(
    roster: DataFrame,
    game_logs: DataFrame,
    fetch_log: DataFrame,
    seasons: Sequence[str] = schemas.DEFAULT_SEASONS,
) -> DataFrame:
    """Requested (active player, season) units without landed rows, with request history."""
    units = active_roster(roster).select(
        "player_id", F.explode(F.array(*[F.lit(s) for s in seasons])).alias("season")
    )
    landed = game_logs.select(F.col("Player_ID").alias("player_id"), "season").distinct()
    missing = units.join(landed, ["player_id", "season"], "left_anti")
    attempts = fetch_log.groupBy("player_id", "season").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.sum(F.when(F.col("status") == "error", 1).otherwise(0)).alias("errors"),
        F.max_by(
            F.struct("status", "http_status", "error"),
            F.struct("requested_at", "attempt_id"),
        ).alias("_last"),
    )
    out = missing.join(attempts, ["player_id", "season"], "left")
    return out.select(
        "player_id",
        "season",
        F.coalesce(F.col("attempts"), F.lit(0)).cast("long").alias("attempts"),
        F.coalesce(F.col("errors"), F.lit(0)).cast("long").alias("errors"),
        F.col("_last.status").alias("last_status"),
        F.col("_last.http_status").alias("last_http_status"),
        F.col("_last.error").alias("last_error"),
    )


def current_extract_ids(game_logs: DataFrame) -> DataFrame:
    """One row per (Player_ID, season): the extract landed last (ties to the larger id).

    Built from a per-(extract, player, season) aggregate, so it has one row per
    landed unit rather than per line and is small enough to broadcast.
    """
    extracts = game_logs.groupBy("extract_id", "Player_ID", "season").agg(
        F.max("landed_at").alias("landed_at")
    )
    return extracts.groupBy("Player_ID", "season").agg(
        F.max_by("extract_id", F.struct("landed_at", "extract_id")).alias("extract_id")
    )


def current_extracts(game_logs: DataFrame) -> DataFrame:
    """Only the lines of each (player, season)'s current extract, values unchanged.

    A line stays when its own (Player_ID, season) group picks its extract, so a
    stray line of another player inside an extract follows that player's group.
    """
    current = current_extract_ids(game_logs)
    return game_logs.join(current, ["Player_ID", "season", "extract_id"], "left_semi").select(
        *schemas.GAME_LOG_COLUMNS
    )


def extract_manifest(game_logs: DataFrame) -> DataFrame:
    """One row per landed extract: owner, size, game-date range, lateness and currency.

    An extract may hold stray lines of other players; its owner is the
    (Player_ID, season) with the most lines, ties to the smaller Player_ID, then
    to the smaller season.
    """
    dated = game_logs.withColumn("_date", parse_game_date("GAME_DATE"))
    per_unit = dated.groupBy("extract_id", "Player_ID", "season").agg(
        F.max("landed_at").alias("landed_at"),
        F.count(F.lit(1)).alias("lines"),
        F.min("_date").alias("first_game_date"),
        F.max("_date").alias("last_game_date"),
    )
    per_extract = per_unit.groupBy("extract_id").agg(
        F.min_by(F.struct("Player_ID", "season"), F.struct(-F.col("lines"), "Player_ID", "season")).alias("_owner"),
        F.max("landed_at").alias("landed_at"),
        F.sum("lines").alias("lines"),
        F.min("first_game_date").alias("first_game_date"),
        F.max("last_game_date").alias("last_game_date"),
    ).select(
        "extract_id",
        F.col("_owner.Player_ID").alias("Player_ID"),
        F.col("_owner.season").alias("season"),
        "landed_at",
        "lines",
        "first_game_date",
        "last_game_date",
    )
    current = current_extract_ids(game_logs).select("extract_id").distinct().withColumn("_cur", F.lit(True))
    out = per_extract.join(current, "extract_id", "left")
    return out.select(
        "extract_id",
        "Player_ID",
        "season",
        "landed_at",
        "lines",
        "first_game_date",
        "last_game_date",
        F.datediff(F.to_date("landed_at"), F.to_date("last_game_date")).cast("int").alias("days_late"),
        F.coalesce(F.col("_cur"), F.lit(False)).alias("is_current"),
    )


def fetch_error_summary(fetch_log: DataFrame) -> DataFrame:
    """Requests per (season, status, http_status): count, players and time range."""
    return fetch_log.groupBy("season", "status", "http_status").agg(
        F.count(F.lit(1)).alias("requests"),
        F.countDistinct("player_id").alias("players"),
        F.min("requested_at").alias("first_at"),
        F.max("requested_at").alias("last_at"),
    )


def repeated_game_lines(game_logs: DataFrame) -> DataFrame:
    """Player-games that landed more than once, and whether the copies disagree on points."""
    grouped = game_logs.groupBy("Player_ID", "Game_ID").agg(
        F.count(F.lit(1)).alias("lines"),
        F.countDistinct("extract_id").alias("extracts"),
        F.countDistinct("PTS").alias("distinct_pts"),
        F.max(F.col("PTS").isNull()).alias("has_null_pts"),
    )
    return grouped.where(F.col("lines") >= 2)


def shared_player_names(roster: DataFrame) -> DataFrame:
    """Display names (outer white space removed) held by two or more roster rows."""
    named = roster.select(
        F.regexp_replace("full_name", r"(?U)^\s+|\s+$", "").alias("name"), "player_id"
    )
    grouped = named.groupBy("name").agg(
        F.count(F.lit(1)).alias("players"),
        F.array_sort(F.collect_list("player_id")).alias("player_ids"),
    )
    return grouped.where(F.col("players") >= 2)



def refetch_plan(gaps: DataFrame, classified: DataFrame) -> DataFrame:
    """Player-seasons to request again: (player_id, season, reason, bad_lines).

    ``gaps`` are the units without landed games (``ingest_gaps``) and ``classified``
    the landed CSV lines (``landed_csv.classify_lines``). A unit is requested again if
    some of its lines are damaged. Without any lines, it is if it was never
    requested or its last request failed.
    """
    owned = classified.select(
        player_of_line(F.col("line")).alias("player_id"),
        season_of_path(F.col("path")).alias("season"),
        F.col("reason").isNotNull().alias("bad"),
    )
    lines = owned.where(F.col("player_id").isNotNull()).groupBy("player_id", "season").agg(
        F.count(F.lit(1)).alias("lines"), F.count_if("bad").alias("bad_lines")
    )
    bad = F.coalesce("bad_lines", F.lit(0))
    reason = (
        F.when(bad > 0, "damaged")
        .when(F.col("lines").isNotNull(), None)
        .when(F.col("attempts") == 0, "never_requested")
        .when(F.col("last_status") == "error", "failed")
    )
    plan = gaps.join(lines, ["player_id", "season"], "left")
    return plan.select("player_id", "season", reason.alias("reason"), bad.alias("bad_lines")).where("reason is not null")
