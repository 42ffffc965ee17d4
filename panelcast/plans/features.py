"""Feature tables of the points models and of the two-stage rate x minutes model.

All history features are computed with the skew-safe operators of
:mod:`panelcast.operators.history` and :mod:`panelcast.operators.ewm`, so a
player holding a large share of the rows is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from panelcast import schemas
from panelcast.functions.columns import (
    as_double,
    extract_opponent,
    home_flag,
    parse_game_date,
    ratio_or_null,
    ratio_or_zero,
)
from panelcast.operators.ewm import ewm_of_short_histories, ewm_scan, span_alpha
from panelcast.session import cut_lineage
from panelcast.operators.history import (
    DEFAULT_BLOCK,
    WHOLE_HISTORY,
    blocked_window,
    full_mean,
    full_stddev,
    history_order,
    long_histories,
    positions,
    running_sums,
)

EWM_SPAN = 10

OPPONENT = "opponentTeamAbbreviation"

# Features that look back on earlier games.
WINDOW_COLUMNS = [
    "pointsLast5",
    "minutesLast5",
    "pointsLast10",
    "minutesLast10",
    "pointsPerMinuteLast5",
    "pointsPerMinuteLast10",
    "pointsVsOpponentLast3",
    "minutesVsOpponentLast3",
]


def game_context(df: DataFrame) -> DataFrame:
    """Parse GAME_DATE (failing on unknown layouts) and add home flag and opponent."""
    return (
        df.withColumn("GAME_DATE", parse_game_date("GAME_DATE"))
        .withColumn("isHomeGame", home_flag("MATCHUP"))
        .withColumn(OPPONENT, extract_opponent("MATCHUP"))
    )


def with_measures(df: DataFrame) -> DataFrame:
    """Add the per-game measures the windows read: points and minutes as doubles
    (NaN as null) and points per minute by the zero-minute rule of the feature table."""
    return (
        df.withColumn("pointsPerMinute", ratio_or_zero("PTS", "MIN"))
        .withColumn("_pts", as_double("PTS"))
        .withColumn("_min", as_double("MIN"))
    )


def _player_windows(w: WindowSpec, lag: int) -> list[tuple[str, Column]]:
    out = []
    for n in (5, 10):
        out.append((f"pointsLast{n}", full_mean(F.col("_pts"), w, 1 - n - lag, -lag)))
        out.append((f"minutesLast{n}", full_mean(F.col("_min"), w, 1 - n - lag, -lag)))
    for n in (5, 10):
        out.append((f"pointsPerMinuteLast{n}", full_mean(F.col("pointsPerMinute"), w, 1 - n - lag, -lag)))
    out.append(("pointsNextGame", F.lead(F.col("_pts"), 1).over(w)))
    out.append(("prevPoints", F.lag(F.col("_pts"), 1).over(w)))
    out.append(("prevMinutes", F.lag(F.col("_min"), 1).over(w)))
    return out


def _opponent_windows(w: WindowSpec, lag: int) -> list[tuple[str, Column]]:
    return [
        ("pointsVsOpponentLast3", full_mean(F.col("_pts"), w, -2 - lag, -lag)),
        ("minutesVsOpponentLast3", full_mean(F.col("_min"), w, -2 - lag, -lag)),
    ]


def add_player_windows(
    df: DataFrame, player: str, date_col: str = "GAME_DATE", lag: int = 0, block: int = DEFAULT_BLOCK
) -> DataFrame:
    """Rolling form over the player's last 5 and 10 games and next-game points.

    Expects :func:`with_measures` columns. A mean is null unless its window
    holds the full number of games, all with values.
    """
    placed = df if "_pos" in df.columns else positions(df, [("_pos", [player])], date_col)
    build = partial(_player_windows, lag=lag)
    return blocked_window(placed, [player], "_pos", back=9 + lag, ahead=1, build=build, block=block)


def add_opponent_windows(
    df: DataFrame, player: str, date_col: str = "GAME_DATE", lag: int = 0, block: int = DEFAULT_BLOCK
) -> DataFrame:
    """Mean points and minutes over the last 3 meetings with the same opponent.

    Expects :func:`with_measures` columns and the opponent column; rows without
    an opponent get nulls and do not count as meetings.
    """
    met = df if "_opos" in df.columns else positions(df, [("_opos", [player, OPPONENT])], date_col)
    build = partial(_opponent_windows, lag=lag)
    return blocked_window(met, [player, OPPONENT], "_opos", back=2 + lag, ahead=0, build=build, block=block)


def feature_table(
    raw: DataFrame,
    lag: int = 0,
    player: str = "PlayerId",
    block: int = DEFAULT_BLOCK,
    whole: int = WHOLE_HISTORY,
) -> DataFrame:
    """The model dataset: raw log plus home flag, opponent, rolling form, usage,
    opponent form and next-game points. No row is dropped. Columns of the raw log
    beyond ``schemas.MEASURED_COLUMNS`` may be missing; the result then lacks them too.

    ``lag=0`` includes the current game in every window, as the points models
    are defined (their label then sits inside the features). ``lag=1`` shifts
    every window one game back, so features use only earlier games.

    The rows are shuffled once, by player. Only players with more than ``whole``
    rows are spread over tasks: theirs meet their windows by ``row_id``, which must be unique.
    """
    if lag not in (0, 1):
        raise ValueError("lag must be 0 or 1")
    columns = [c for c in schemas.FEATURE_TABLE_COLUMNS if c in raw.columns or c in dict(schemas.FEATURE_FIELDS)]
    busy = long_histories(raw, player, whole)
    rows = with_measures(game_context((raw if busy is None else raw.where(~busy)).repartition(player)))
    for keys, build in (([player], _player_windows), ([player, OPPONENT], _opponent_windows)):
        known = reduce(Column.__and__, [F.col(k).isNotNull() for k in keys])
        windows = build(history_order(keys, "GAME_DATE"), lag)
        rows = rows.select("*", *[F.when(known, c).alias(name) for name, c in windows])
    short = rows.select(*columns)
    if busy is None:
        return short
    table = game_context(raw.where(busy)).withColumn("pointsPerMinute", ratio_or_zero("PTS", "MIN"))
    windows = window_features(raw.where(busy), lag, player, block)
    return short.unionByName(table.join(windows, "row_id").select(*columns))


def window_features(raw: DataFrame, lag: int = 0, player: str = "PlayerId", block: int = DEFAULT_BLOCK) -> DataFrame:
    """Every game's rolling form, form against the opponent and next game, by ``row_id``.

    Only keys and the measured columns go through the ranking and the windows.
    They are materialised first, since the ranking reads them several times.
    """
    staged = raw.select(
        "row_id",
        player,
        parse_game_date("GAME_DATE").alias("GAME_DATE"),
        extract_opponent("MATCHUP").alias(OPPONENT),
        ratio_or_zero("PTS", "MIN").alias("pointsPerMinute"),
        as_double("PTS").alias("_pts"),
        as_double("MIN").alias("_min"),
    )
    series = [("_pos", [player]), ("_opos", [player, OPPONENT])]
    placed = positions(cut_lineage(staged), series, "GAME_DATE")
    rolled = add_player_windows(placed, player, lag=lag, block=block)
    both = add_opponent_windows(rolled, player, lag=lag, block=block)
    return both.select("row_id", *WINDOW_COLUMNS, "pointsNextGame")


def form_of_measures(raw: DataFrame, measures: Sequence[str], player: str = "PlayerId") -> dict[str, DataFrame]:
    """Complete model rows of each measure: the points models' features with its form in place of points'.

    All windows end with the game before. Columns are called like those of the
    points models (``complete_model_rows``), the label included. Games are placed in
    their histories once for all measures, and the minutes' windows are shared.
    """
    unknown = [m for m in measures if m not in raw.columns]
    if unknown:
        raise ValueError(f"no such columns: {', '.join(unknown)}")
    measures = list(dict.fromkeys(measures))
    staged = raw.select(
        "row_id",
        player,
        parse_game_date("GAME_DATE").alias("GAME_DATE"),
        extract_opponent("MATCHUP").alias(OPPONENT),
        home_flag("MATCHUP").alias("isHomeGame"),
        as_double("MIN").alias("_min"),
        *[as_double(m).alias(f"_v_{m}") for m in measures],
        *[ratio_or_zero(m, "MIN").alias(f"_r_{m}") for m in measures],
    )
    placed = positions(cut_lineage(staged), [("_pos", [player]), ("_opos", [player, OPPONENT])], "GAME_DATE")

    def form(w: WindowSpec):
        last10 = [("minutesLast10", "_min"), *[(f"_v10_{m}", f"_v_{m}") for m in measures]]
        last10 += [(f"_r10_{m}", f"_r_{m}") for m in measures]
        return [(name, full_mean(F.col(value), w, -10, -1)) for name, value in last10]

    def against_opponent(w: WindowSpec):
        last3 = [("minutesVsOpponentLast3", "_min"), *[(f"_o3_{m}", f"_v_{m}") for m in measures]]
        return [(name, full_mean(F.col(value), w, -3, -1)) for name, value in last3]

    rolled = blocked_window(placed, [player], "_pos", back=10, ahead=0, build=form)
    both = cut_lineage(blocked_window(rolled, [player, OPPONENT], "_opos", back=3, ahead=0, build=against_opponent))
    columns = [*schemas.POINTS_FEATURES, schemas.POINTS_LABEL]
    return {
        m: _complete(
            both.select(
                "row_id",
                F.col(f"_v10_{m}").alias("pointsLast10"),
                "minutesLast10",
                F.col(f"_r10_{m}").alias("pointsPerMinuteLast10"),
                F.col(f"_o3_{m}").alias("pointsVsOpponentLast3"),
                "minutesVsOpponentLast3",
                "isHomeGame",
                F.col(f"_v_{m}").alias(schemas.POINTS_LABEL),
            ),
            columns,
        )
        for m in measures
    }


def stage_measures(game_logs: DataFrame, player: str = "Player_ID", keep: Sequence[str] = ()) -> DataFrame:
    """What the two-stage features are made of."""
    return game_logs.select(
        "row_id",
        player,
        *keep,
        parse_game_date("GAME_DATE").alias("game_date"),
        home_flag("MATCHUP").alias("isHomeGame"),
        as_double("PTS").alias("PTS"),
        as_double("MIN").alias("MIN"),
        ratio_or_null("PTS", "MIN").alias("pointsPerMinute"),
        ratio_or_null("FGA", "MIN").alias("usagePerMinute"),
    )


def placed_measures(game_logs: DataFrame, player: str = "Player_ID", keep: Sequence[str] = ()) -> DataFrame:
    """``stage_measures`` numbered in history order (``_pos``) and materialised."""
    return cut_lineage(positions(stage_measures(game_logs, player, keep), [("_pos", [player])], "game_date"))


def add_career_means(placed: DataFrame, player: str = "Player_ID", block: int = DEFAULT_BLOCK) -> DataFrame:
    """Add careerPointsPerMinute and careerMinutes: means over the player's earlier games."""
    rate, minutes = F.col("pointsPerMinute"), F.col("MIN")
    sums = [
        ("_sum_rate", rate),
        ("_n_rate", rate.isNotNull().cast("double")),
        ("_sum_min", minutes),
        ("_n_min", minutes.isNotNull().cast("double")),
    ]
    summed = running_sums(placed, [player], "_pos", sums, block=block)

    def earlier(total: str, n: str, value: Column) -> Column:
        games = F.col(n) - value.isNotNull().cast("double")
        return F.when(games > 0, (F.col(total) - F.coalesce(value, F.lit(0.0))) / games)

    return summed.withColumns(
        {
            "careerPointsPerMinute": earlier("_sum_rate", "_n_rate", rate),
            "careerMinutes": earlier("_sum_min", "_n_min", minutes),
        }
    )


def add_minutes_volatility(placed: DataFrame, player: str = "Player_ID", block: int = DEFAULT_BLOCK) -> DataFrame:
    """Add minutesStdLast5: the standard deviation of minutes over the player's previous five games."""

    def volatility(w: WindowSpec):
        return [("minutesStdLast5", full_stddev(F.col("MIN"), w, -5, -1))]

    return blocked_window(placed, [player], "_pos", back=5, ahead=0, build=volatility, block=block)


# The weighted means of the two-stage features and the measures behind them.
WEIGHTED = {
    "ewmPointsPerMinute": "pointsPerMinute",
    "ewmUsagePerMinute": "usagePerMinute",
    "ewmMinutes": "MIN",
}


def two_stage_history(
    game_logs: DataFrame, player: str = "Player_ID", block: int = DEFAULT_BLOCK, whole: int = WHOLE_HISTORY
) -> DataFrame:
    """Lagged history features of both stages, on every row of the log.

    One row per input row: row_id, the player, the weighted means up to and
    including the row (``*Now``) and as of the previous row, career means over
    earlier rows, the standard deviation of the previous five minutes, the home
    flag, points per minute (null over zero minutes) and the labels. The rows are
    shuffled once, but for players with more than ``whole`` of them.
    """
    busy = long_histories(game_logs, player, whole)
    short = _short_stage_history(game_logs if busy is None else game_logs.where(~busy), player)
    return short if busy is None else short.unionByName(_long_stage_history(game_logs.where(busy), player, block))


def earlier_means(w: WindowSpec) -> list[tuple[str, Column]]:
    """Career means over the earlier rows of a whole history."""
    earlier = w.rowsBetween(Window.unboundedPreceding, -1)
    return [
        ("careerPointsPerMinute", F.avg("pointsPerMinute").over(earlier)),
        ("careerMinutes", F.avg("MIN").over(earlier)),
    ]


def _short_stage_history(game_logs: DataFrame, player: str) -> DataFrame:
    rows, order = stage_measures(game_logs, player).repartition(player), history_order([player], "game_date")
    columns = [*earlier_means(order), ("minutesStdLast5", full_stddev(F.col("MIN"), order, -5, -1))]
    rows = rows.select("*", *[c.alias(name) for name, c in columns], *[F.col(m).alias(n) for n, m in WEIGHTED.items()])
    by_date = [F.col("game_date").asc_nulls_last(), F.col("row_id")]
    means = ewm_of_short_histories(rows, player, by_date, list(WEIGHTED), span_alpha(EWM_SPAN))
    found = {name: F.col(name) for name, _ in columns}
    found |= {f"{n}Now": F.col(f"{n}Now") for n in WEIGHTED} | {n: F.col(f"{n}Before") for n in WEIGHTED}
    return means.withColumns({n: F.when(F.col(player).isNotNull(), c) for n, c in found.items()}).select(
        *_stage_columns(player)
    )


def _long_stage_history(game_logs: DataFrame, player: str, block: int) -> DataFrame:
    series = {f"{n}Now": F.col(measure) for n, measure in WEIGHTED.items()}
    placed = placed_measures(game_logs, player)
    smoothed = ewm_scan(placed, [player], "_pos", series, span_alpha(EWM_SPAN), block=block)
    careers = add_career_means(smoothed, player, block)

    def lagged(w: WindowSpec):
        means = [(n, F.lag(f"{n}Now", 1).over(w)) for n in WEIGHTED]
        return [*means, ("minutesStdLast5", full_stddev(F.col("MIN"), w, -5, -1))]

    out = blocked_window(careers, [player], "_pos", back=5, ahead=0, build=lagged, block=block)
    return out.select(*_stage_columns(player))


def _stage_columns(player: str) -> list[str]:
    return [
        "row_id",
        player,
        "game_date",
        *[f"{n}Now" for n in WEIGHTED],
        *WEIGHTED,
        "careerPointsPerMinute",
        "careerMinutes",
        "minutesStdLast5",
        "isHomeGame",
        "pointsPerMinute",
        "MIN",
        "PTS",
    ]


def career_means(game_logs: DataFrame, player: str = "Player_ID", whole: int = WHOLE_HISTORY) -> DataFrame:
    """(row_id, careerPointsPerMinute, careerMinutes): means over the player's earlier games."""
    columns = ["row_id", "careerPointsPerMinute", "careerMinutes"]
    busy = long_histories(game_logs, player, whole)
    rows = stage_measures(game_logs if busy is None else game_logs.where(~busy), player)
    means = earlier_means(history_order([player], "game_date"))
    short = rows.select("row_id", *[F.when(F.col(player).isNotNull(), c).alias(name) for name, c in means])
    if busy is None:
        return short
    return short.unionByName(add_career_means(placed_measures(game_logs.where(busy), player), player).select(*columns))


def _complete(df: DataFrame, cols: list[str]) -> DataFrame:
    return df.na.drop(subset=cols)


def efficiency_features(history: DataFrame, player: str = "Player_ID") -> DataFrame:
    """Rate-stage rows: the five lagged efficiency features and points per minute.

    Rows with any of them missing are dropped after the histories are built.
    """
    cols = schemas.RATE_FEATURES + [schemas.RATE_LABEL]
    return _complete(history, cols).select("row_id", player, *cols)


def minutes_features(history: DataFrame, player: str = "Player_ID") -> DataFrame:
    """Minutes-stage rows: the four lagged minutes features and minutes played."""
    cols = schemas.MINUTES_FEATURES + [schemas.MINUTES_LABEL]
    return _complete(history, cols).select("row_id", player, *cols)


def aligned_rows(history: DataFrame) -> DataFrame:
    """Rows present in both stage tables.

    Both stages come from one history table, so alignment is a null filter
    rather than a join of two tables. Columns that neither stage reads are left out.
    """
    cols = schemas.RATE_FEATURES + [schemas.RATE_LABEL] + schemas.MINUTES_FEATURES + [schemas.MINUTES_LABEL]
    return _complete(history, sorted(set(cols))).drop("game_date", *[f"{n}Now" for n in WEIGHTED])


def complete_model_rows(features: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Points-model input: the six form features and PTS, incomplete rows dropped.

    ``keep`` names extra feature-table columns to carry along at the end.
    """
    cols = schemas.POINTS_FEATURES + [schemas.POINTS_LABEL]
    return _complete(features, cols).select(
        "row_id",
        "PlayerId",
        "PlayerName",
        *schemas.POINTS_FEATURES,
        F.col("PTS").cast("double").alias("PTS"),
        *keep,
    )


PLAYER_FORM = [
    "pointsLast5",
    "minutesLast5",
    "pointsLast10",
    "minutesLast10",
    "pointsPerMinuteLast5",
    "pointsPerMinuteLast10",
]


def current_form_snapshot(features: DataFrame, form: Sequence[str] = PLAYER_FORM) -> DataFrame:
    """Each player's form as of their latest dated game.

    ``max_by`` is an aggregate with a map-side partial step, so a busy player
    costs no more than any other group.
    """
    cols = list(form)
    dated = features.where(F.col("GAME_DATE").isNotNull())
    latest = dated.groupBy("PlayerId").agg(
        F.max_by(F.struct("PlayerName", "row_id", "GAME_DATE", *cols), F.struct("GAME_DATE", "row_id")).alias("_s")
    )
    return latest.select("PlayerId", *[F.col(f"_s.{c}").alias(c) for c in ["PlayerName", "row_id", "GAME_DATE"] + cols])


def opponent_form_snapshot(features: DataFrame) -> DataFrame:
    """Each player's form against each opponent as of their latest dated meeting."""
    met = features.where(F.col(OPPONENT).isNotNull())
    grouped = met.groupBy("PlayerId", OPPONENT).agg(
        F.count(F.lit(1)).alias("meetings"),
        F.max_by(
            F.struct("row_id", "GAME_DATE", "pointsVsOpponentLast3", "minutesVsOpponentLast3"),
            F.when(F.col("GAME_DATE").isNotNull(), F.struct("GAME_DATE", "row_id")),
        ).alias("_s"),
    )
    return grouped.where(F.col("_s").isNotNull()).select(
        "PlayerId",
        OPPONENT,
        "meetings",
        F.col("_s.row_id").alias("row_id"),
        F.col("_s.GAME_DATE").alias("GAME_DATE"),
        F.col("_s.pointsVsOpponentLast3").alias("pointsVsOpponentLast3"),
        F.col("_s.minutesVsOpponentLast3").alias("minutesVsOpponentLast3"),
    )


def home_away_split(features: DataFrame) -> DataFrame:
    """Each player's scoring at home and away: games, mean points and minutes, and the home edge.

    Takes one line per game (see ``extracts.latest_game_lines``).
    Rows without a home flag are left out; means skip missing values. One
    aggregate with conditional sums, so a busy player is pre-aggregated on the
    map side like any other.
    """
    home = F.col("isHomeGame") == 1
    away = F.col("isHomeGame") == 0
    pts = as_double("PTS")
    mins = as_double("MIN")
    grouped = features.where(F.col("isHomeGame").isNotNull()).groupBy("PlayerId").agg(
        F.first("PlayerName").alias("PlayerName"),
        F.sum(home.cast("long")).alias("home_games"),
        F.sum(away.cast("long")).alias("away_games"),
        F.avg(F.when(home, pts)).alias("home_points"),
        F.avg(F.when(away, pts)).alias("away_points"),
        F.avg(F.when(home, mins)).alias("home_minutes"),
        F.avg(F.when(away, mins)).alias("away_minutes"),
    )
    return grouped.withColumn("home_edge", F.col("home_points") - F.col("away_points"))


def season_scoring_summary(raw: DataFrame) -> DataFrame:
    """Per player and season: games, games played (minutes above 0), total and mean points,
    mean minutes, and points per minute as a ratio of sums over the games played.

    Takes one line per game (see ``extracts.latest_game_lines``).
    """
    pts = as_double("PTS")
    mins = as_double("MIN")
    played = mins > 0
    return (
        raw.groupBy("PlayerId", "season")
        .agg(
            F.first("PlayerName").alias("PlayerName"),
            F.count(F.lit(1)).alias("games"),
            F.sum(F.coalesce(played, F.lit(False)).cast("long")).alias("games_played"),
            F.sum(pts).alias("points"),
            F.avg(pts).alias("mean_points"),
            F.avg(mins).alias("mean_minutes"),
            F.sum(F.when(played, pts)).alias("_pp"),
            F.sum(F.when(played & pts.isNotNull(), mins)).alias("_pm"),
        )
        .select(
            "PlayerId",
            "PlayerName",
            "season",
            "games",
            "games_played",
            "points",
            "mean_points",
            "mean_minutes",
            F.when(F.col("_pm") > 0, F.col("_pp") / F.col("_pm")).alias("points_per_minute"),
        )
    )


# Values are first counted in ranges this wide, so that no task ranks all values of a busy group.
QUANTILE_RANGE = 1 / 64


def exact_quartiles(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """(keys, q1, median, q3) of the non-null values of each group, interpolated between neighbours.

    Equal values are counted first. Each range of values then knows how many lie
    below it, and only values of one range are ranked together.
    """
    keys = list(keys)
    counts = df.where(F.col(value).isNotNull()).groupBy(*keys, F.col(value).alias("_v")).agg(F.count(F.lit(1)).alias("_n"))
    counts = counts.withColumn("_range", F.floor(F.col("_v") / QUANTILE_RANGE))
    ranges = counts.groupBy(*keys, "_range").agg(F.sum("_n").alias("_in_range"))
    every, below = Window.partitionBy(*keys), Window.partitionBy(*keys).orderBy("_range")
    ranges = ranges.select(
        *keys,
        "_range",
        (F.sum("_in_range").over(below) - F.col("_in_range")).alias("_below"),
        F.sum("_in_range").over(every).alias("_all"),
    )
    within = F.sum("_n").over(Window.partitionBy(*keys, "_range").orderBy("_v"))
    placed = counts.withColumn("_upto", within).join(ranges, [*keys, "_range"])
    end = F.col("_below") + F.col("_upto")

    def at(place: Column) -> Column:
        return F.max(F.when((place >= end - F.col("_n")) & (place < end), F.col("_v")))

    def quantile(share: float) -> tuple[Column, Column, Column]:
        place = F.lit(share) * (F.col("_all") - 1)
        return at(F.floor(place)), at(F.ceil(place)), F.max(place - F.floor(place))

    shares = {"q1": 0.25, "median": 0.5, "q3": 0.75}
    found = placed.groupBy(*keys).agg(
        *[c.alias(f"_{name}{i}") for name, share in shares.items() for i, c in enumerate(quantile(share))]
    )
    return found.select(
        *keys,
        *[(F.col(f"_{q}0") + F.col(f"_{q}2") * (F.col(f"_{q}1") - F.col(f"_{q}0"))).alias(q) for q in shares],
    )


def minutes_volatility_report(game_logs: DataFrame, roster: DataFrame) -> DataFrame:
    """Per player and season: lines, and the spread of the minutes model's volatility feature over them.

    Player-seasons in which the feature is never known stay, without statistics.
    """
    keys, std = ["Player_ID", "season"], "minutesStdLast5"
    rows = add_minutes_volatility(placed_measures(game_logs, keep=["season"])).select(*keys, std)
    totals = rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(std).alias("measured"),
        F.avg(std).alias("mean_std"),
        F.min(std).alias("min_std"),
        F.max(std).alias("max_std"),
    )
    names = roster.select(F.col("player_id").alias("Player_ID"), F.col("full_name").alias("PlayerName"))
    return (
        totals.join(exact_quartiles(rows, keys, std), keys, "left")
        .join(names, "Player_ID", "left")
        .select(
            *keys,
            "PlayerName",
            "lines",
            "measured",
            "mean_std",
            "min_std",
            F.col("q1").alias("q1_std"),
            F.col("median").alias("median_std"),
            F.col("q3").alias("q3_std"),
            "max_std",
        )
    )


def rolling_form_by_season(game_logs: DataFrame, player: str = "Player_ID", block: int = DEFAULT_BLOCK) -> DataFrame:
    """Rolling points and minutes over a player's last 5 and 10 games, and over those of the same season only.

    The second kind starts anew with each season and is null until the season has enough games.
    """
    narrow = game_logs.select(
        "row_id",
        player,
        "season",
        parse_game_date("GAME_DATE").alias("game_date"),
        as_double("PTS").alias("_pts"),
        as_double("MIN").alias("_min"),
    )
    placed = positions(cut_lineage(narrow), [("_pos", [player]), ("_spos", [player, "season"])], "game_date")

    def means(points: str, minutes: str):
        def build(w: WindowSpec):
            return [
                (f"{name}Last{n}", full_mean(F.col(value), w, 1 - n, 0))
                for n in (5, 10)
                for name, value in ((points, "_pts"), (minutes, "_min"))
            ]

        return build

    rolled = blocked_window(placed, [player], "_pos", back=9, ahead=0, build=means("points", "minutes"), block=block)
    seasonal = means("seasonPoints", "seasonMinutes")
    both = blocked_window(rolled, [player, "season"], "_spos", back=9, ahead=0, build=seasonal, block=block)
    names = [f"{name}Last{n}" for n in (5, 10) for name in ("points", "minutes")]
    return both.select("row_id", player, "season", *names, *[f"season{c[0].upper()}{c[1:]}" for c in names])


def feature_drift(table: DataFrame, columns: Sequence[str]) -> DataFrame:
    """How far the distribution of each column has moved from one season to the next one in ``table``.

    One row per column and season but the first: known values and their means in both
    seasons, and the largest difference between the shares of values up to any
    point (0: same distribution, 1: no overlap), on values rounded to 6 decimals.
    Equal values are counted first. Running totals are built from ranges of
    values, so no task ranks all values of a season.
    """
    seasons = table.select("season").distinct()
    # One row for each season.
    pairs = seasons.withColumn("_before", F.lag("season").over(Window.orderBy("season"))).where("_before IS NOT NULL")
    named = F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), as_double(c).alias("_x")) for c in columns]))
    long = table.select("season", named.alias("_f")).select("season", "_f.feature", "_f._x")
    value = F.round("_x", 6) + F.lit(0.0)
    counts = cut_lineage(
        long.groupBy("season", "feature", value.alias("_v")).agg(F.count("_x").alias("_n"), F.sum("_x").alias("_sum"))
    )
    totals = counts.groupBy("season", "feature").agg(F.sum("_n").alias("n"), F.sum("_sum").alias("_total"))
    totals = totals.select("season", "feature", "n", F.when(F.col("n") > 0, F.col("_total") / F.col("n")).alias("mean"))
    now = pairs.join(totals, "season").withColumnsRenamed({"n": "n_now", "mean": "mean_now"})
    before = totals.withColumnsRenamed({"season": "_before", "n": "n_before", "mean": "mean_before"})
    sizes = now.join(before, ["_before", "feature"])

    known = counts.where(F.col("_v").isNotNull())
    none = F.lit(0).cast("long")
    own = known.join(pairs, "season").select("season", "feature", "_v", F.col("_n").alias("_now"), none.alias("_old"))
    old = known.withColumnRenamed("season", "_before").join(pairs, "_before")
    old = old.select("season", "feature", "_v", none.alias("_now"), F.col("_n").alias("_old"))
    keys = ["season", "feature"]
    steps = own.unionByName(old).groupBy(*keys, "_v").agg(F.sum("_now").alias("_now"), F.sum("_old").alias("_old"))
    steps = steps.withColumn("_range", F.floor(F.col("_v") / QUANTILE_RANGE))
    ranges = steps.groupBy(*keys, "_range").agg(F.sum("_now").alias("_in_now"), F.sum("_old").alias("_in_old"))
    upto = Window.partitionBy(*keys).orderBy("_range")
    ranges = ranges.select(
        *keys,
        "_range",
        *[(F.sum(f"_in_{k}").over(upto) - F.col(f"_in_{k}")).alias(f"_below_{k}") for k in ("now", "old")],
    )
    within = Window.partitionBy(*keys, "_range").orderBy("_v")
    placed = steps.select(*keys, "_range", *[F.sum(f"_{k}").over(within).alias(f"_upto_{k}") for k in ("now", "old")])
    shares = placed.join(ranges, [*keys, "_range"]).join(sizes.select(*keys, "n_now", "n_before"), keys)
    share_now = (F.col("_below_now") + F.col("_upto_now")) / F.nullif("n_now", F.lit(0))
    share_old = (F.col("_below_old") + F.col("_upto_old")) / F.nullif("n_before", F.lit(0))
    distance = shares.groupBy(*keys).agg(F.max(F.abs(share_now - share_old)).alias("distance"))
    return sizes.join(distance, keys, "left").select(
        "feature", "season", "n_before", "n_now", "mean_before", "mean_now", "distance"
    )


ALLOWED_DAYS = 30


def opponent_allowed_rate(table: DataFrame, days: int = ALLOWED_DAYS) -> DataFrame:
    """(opponent, day, opponentAllowedRate): points per minute that all players scored against a team lately.

    Ratio of sums over games of the ``days`` days before ``day``, that day excluded. Games are
    summed up by team and day first, so the rest handles one row for each of these.
    """
    points, minutes = as_double("PTS"), as_double("MIN")
    day = F.to_date("GAME_DATE").alias("_day")
    dated = table.where(F.col("GAME_DATE").isNotNull() & F.col(OPPONENT).isNotNull())
    both = points.isNotNull() & minutes.isNotNull()
    daily = dated.groupBy(OPPONENT, day).agg(
        F.sum(F.when(both, points)).alias("_points"), F.sum(F.when(both, minutes)).alias("_minutes")
    )
    recent = Window.partitionBy(OPPONENT).orderBy(F.unix_date("_day")).rangeBetween(-days, -1)
    allowed = F.sum("_points").over(recent) / F.nullif(F.sum("_minutes").over(recent), F.lit(0.0))
    return daily.select(OPPONENT, "_day", allowed.alias("opponentAllowedRate"))
