"""End-to-end model jobs: from landed extracts to metrics, importance and case studies.

Each job takes the landed tables as DataFrames and an output folder for its
side outputs, and returns its one-row report as a DataFrame.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast import schemas
from panelcast.functions.columns import as_double
from panelcast.operators.split import exact_hash_split
from panelcast.plans import diagnostics, features, models
from panelcast.session import cut_lineage, write_parquet
from panelcast.sources import extracts

CASE_STUDY_PLAYER = "Corvin Maddox-Ilunga"
SPLIT_SEED = 42
TEST_SHARE = 0.2


@dataclass
class PointsData:
    """The points models' rows, split once: complete_model_rows plus GAME_DATE and is_test."""

    features: DataFrame
    rows: DataFrame

    @property
    def train(self) -> DataFrame:
        return self.rows.where(~F.col("is_test"))

    @property
    def test(self) -> DataFrame:
        return self.rows.where(F.col("is_test"))


def points_data(game_logs: DataFrame, roster: DataFrame, lag: int = 0, seasons: Sequence[str] = schemas.DEFAULT_SEASONS) -> PointsData:
    """Feature table, complete rows and the exact 80/20 hash split, materialised once."""
    raw = extracts.ingest_game_logs(game_logs, roster, seasons)
    table = features.feature_table(raw, lag=lag)
    complete = cut_lineage(features.complete_model_rows(table, keep=["GAME_DATE"]))
    split = cut_lineage(exact_hash_split(complete, "row_id", SPLIT_SEED, TEST_SHARE))
    return PointsData(features=table, rows=split)


def linear_model(data: PointsData) -> PipelineModel:
    return models.fit_linear(data.train, schemas.POINTS_FEATURES, schemas.POINTS_LABEL)


def boosted_model(data: PointsData, params: models.BoostingParams = models.POINTS_BOOSTING) -> PipelineModel:
    return models.fit_boosted(data.train, schemas.POINTS_FEATURES, schemas.POINTS_LABEL, params)


def test_predictions(model: PipelineModel, data: PointsData) -> DataFrame:
    """row_id, PlayerId, PlayerName, GAME_DATE, actual and predicted points of every test row."""
    scored = models.predict(model, data.test)
    return scored.select(
        "row_id",
        "PlayerId",
        "PlayerName",
        "GAME_DATE",
        F.col("PTS").alias("actual"),
        F.col("prediction").alias("predicted"),
    )


def report_row(model_name: str, data: PointsData, predictions: DataFrame) -> DataFrame:
    """One row: model, n_train, n_test, rmse and mae over the test rows."""
    counts = data.rows.agg(
        F.sum(F.when(~F.col("is_test"), 1).otherwise(0)).cast("long").alias("n_train"),
        F.sum(F.when(F.col("is_test"), 1).otherwise(0)).cast("long").alias("n_test"),
    )
    metrics = predictions.agg(*diagnostics.error_metrics())
    n = counts.first()
    m = metrics.first()
    spark = predictions.sparkSession
    return spark.createDataFrame(
        [(model_name, n["n_train"], n["n_test"], m["rmse"], m["mae"])],
        "model string, n_train bigint, n_test bigint, rmse double, mae double",
    )


def write_case_study(predictions: DataFrame, data: PointsData, name: str, path: str) -> DataFrame:
    """Write one player's held-out actual-versus-predicted rows; fails when there are none."""
    study = diagnostics.player_case_study(predictions, name)
    write_parquet(study, path)
    return study


def linear_points_report(
    game_logs: DataFrame,
    roster: DataFrame,
    output: str,
    case_player: str = CASE_STUDY_PLAYER,
    lag: int = 0,
    data: PointsData | None = None,
    model: PipelineModel | None = None,
) -> DataFrame:
    """Least-squares baseline end to end, on new folders under ``output``.

    Writes ``<output>/coefficient_importance`` and ``<output>/case_study``;
    raises ValueError, writing no case study, when ``case_player`` has no
    held-out games. ``data`` and ``model`` may pass in a split and fit already
    made from the same tables.
    """
    data = data or points_data(game_logs, roster, lag=lag)
    model = model or linear_model(data)
    preds = cut_lineage(test_predictions(model, data))
    terms = models.linear_coefficients(model, schemas.POINTS_FEATURES, game_logs.sparkSession)
    write_parquet(diagnostics.coefficient_importance(terms), f"{output}/coefficient_importance")
    write_case_study(preds, data, case_player, f"{output}/case_study")
    return report_row("linear" if lag == 0 else f"linear_lag{lag}", data, preds)


def boosted_points_report(
    game_logs: DataFrame,
    roster: DataFrame,
    output: str,
    case_player: str = CASE_STUDY_PLAYER,
    lag: int = 0,
    params: models.BoostingParams = models.POINTS_BOOSTING,
    importance_repeats: int = 10,
    data: PointsData | None = None,
    model: PipelineModel | None = None,
) -> DataFrame:
    """Boosted-tree model end to end, with permutation importance and the case study.

    ``data`` and ``model`` may pass in a split and fit already made from the
    same tables.
    """
    data = data or points_data(game_logs, roster, lag=lag)
    model = model or boosted_model(data, params)
    preds = cut_lineage(test_predictions(model, data))
    importance = diagnostics.permutation_importance(
        model, data.train, schemas.POINTS_FEATURES, schemas.POINTS_LABEL, repeats=importance_repeats, seed=SPLIT_SEED
    )
    write_parquet(importance, f"{output}/permutation_importance")
    write_case_study(preds, data, case_player, f"{output}/case_study")
    return report_row("boosted" if lag == 0 else f"boosted_lag{lag}", data, preds)


@dataclass
class TwoStageData:
    """Aligned rows of both stages with one shared split."""

    rows: DataFrame

    @property
    def train(self) -> DataFrame:
        return self.rows.where(~F.col("is_test"))

    @property
    def test(self) -> DataFrame:
        return self.rows.where(F.col("is_test"))


def two_stage_data(log: DataFrame, player: str = "Player_ID") -> TwoStageData:
    """Both stage feature sets on one history table, aligned and split once."""
    history = features.two_stage_history(log, player=player)
    aligned = cut_lineage(features.aligned_rows(history))
    return TwoStageData(cut_lineage(exact_hash_split(aligned, "row_id", SPLIT_SEED, TEST_SHARE)))


def fit_two_stage(data: TwoStageData, params: models.BoostingParams = models.STAGE_BOOSTING) -> models.TwoStageModel:
    return models.fit_two_stage(
        data.train,
        schemas.RATE_FEATURES,
        schemas.RATE_LABEL,
        schemas.MINUTES_FEATURES,
        schemas.MINUTES_LABEL,
        params,
    )


def two_stage_predictions(model: models.TwoStageModel, data: TwoStageData, player: str = "Player_ID") -> DataFrame:
    """Every aligned test row with both stage predictions and their product."""
    scored = models.predict_two_stage(model, data.test)
    return scored.select(
        "row_id", player, "PTS", "pointsPerMinute", "MIN", "rate_pred", "minutes_pred", "points_pred"
    )


def error_decomposition(predictions: DataFrame) -> DataFrame:
    """n_test and the RMSE of points, rate and minutes over the aligned test rows."""

    def rmse(a: str, p: str):
        e = F.col(a) - F.col(p)
        return F.sqrt(F.avg(e * e))

    return predictions.agg(
        F.count(F.lit(1)).alias("n_test"),
        rmse("PTS", "points_pred").alias("rmse_points"),
        rmse("pointsPerMinute", "rate_pred").alias("rmse_rate"),
        rmse("MIN", "minutes_pred").alias("rmse_minutes"),
    )


def two_stage_points_report(
    game_logs: DataFrame,
    roster: DataFrame,
    model_dir: str,
    seasons: Sequence[str] = schemas.DEFAULT_SEASONS,
    params: models.BoostingParams = models.STAGE_BOOSTING,
) -> DataFrame:
    """Rate x minutes model end to end on the ingested raw log; saves both models."""
    raw = extracts.ingest_game_logs(game_logs, roster, seasons)
    data = two_stage_data(raw)
    model = fit_two_stage(data, params)
    model.save(model_dir)
    preds = two_stage_predictions(model, data)
    errors = error_decomposition(preds).first()
    n_aligned = data.rows.count()
    spark = game_logs.sparkSession
    return spark.createDataFrame(
        [(n_aligned, errors["n_test"], errors["rmse_points"], errors["rmse_rate"], errors["rmse_minutes"])],
        "n_aligned bigint, n_test bigint, rmse_points double, rmse_rate double, rmse_minutes double",
    )


BACKTEST = (
    "season string, n_train long, n_test long, form_rmse double, linear_rmse double, linear_mae double, "
    "boosted_rmse double, boosted_mae double"
)


def season_backtest(lines: DataFrame, params: models.BoostingParams = models.POINTS_BOOSTING) -> DataFrame:
    """Errors on each season of models that were fitted on all earlier seasons.

    ``lines`` holds one line per player and game (``extracts.latest_game_lines``).
    One row per season but the first: sizes, and errors of predicting the mean
    points of the last 10 games, of least squares and of boosted trees. All features
    use earlier games only. One pass sums up what every linear fit needs.
    """
    table = features.feature_table(lines, lag=1).where(F.col("GAME_DATE").isNotNull())
    rows = cut_lineage(features.complete_model_rows(table, keep=["season"]))
    inputs, label = schemas.POINTS_FEATURES, schemas.POINTS_LABEL
    sums = models.product_sums(rows, inputs, label, "season")
    seasons = sorted(sums)
    fits, scored = [], []
    for season in seasons[1:]:
        earlier = sum(sums[s] for s in seasons if s < season)
        fits.append((season, int(earlier[0, 0]), models.least_squares(earlier)))
        boosted = models.fit_boosted(rows.where(F.col("season") < season), inputs, label, params, "boosted")
        scored.append(models.predict(boosted, rows.where(F.col("season") == season), "boosted"))
    spark = lines.sparkSession
    if not fits:
        return spark.createDataFrame([], BACKTEST)
    terms = spark.createDataFrame(fits, "season string, n_train long, terms array<double>")
    linear = models.linear_value([F.col("terms")[i] for i in range(len(inputs) + 1)], [F.col(c) for c in inputs])
    scored = reduce(DataFrame.unionByName, scored).join(terms, "season").withColumn("linear", linear)
    errors = [
        e.alias(f"{name}_{kind}")
        for name, predicted in (("form", "pointsLast10"), ("linear", "linear"), ("boosted", "boosted"))
        for kind, e in zip(("rmse", "mae"), diagnostics.error_metrics(label, predicted), strict=True)
    ]
    found = scored.groupBy("season").agg(F.first("n_train").alias("n_train"), F.count(F.lit(1)).alias("n_test"), *errors)
    return found.drop("form_mae")


def other_measures_report(
    game_logs: DataFrame, roster: DataFrame, measures: Sequence[str], seasons: Sequence[str] = schemas.DEFAULT_SEASONS
) -> DataFrame:
    """The leak-free linear baseline for other columns of the game log than points, one row per measure.

    ``mean_rmse`` is the error of predicting the mean of the training rows.
    """
    spark, inputs, label = game_logs.sparkSession, schemas.POINTS_FEATURES, schemas.POINTS_LABEL
    by_measure = features.form_of_measures(extracts.ingest_game_logs(game_logs, roster, seasons), measures)
    split = [
        exact_hash_split(rows, "row_id", SPLIT_SEED, TEST_SHARE).withColumn("measure", F.lit(measure))
        for measure, rows in by_measure.items()
    ]
    rows = cut_lineage(reduce(DataFrame.unionByName, split))
    sums = models.product_sums(rows.where(~F.col("is_test")), inputs, label, "measure")
    fits = [(m, int(s[0, 0]), float(s[0, -1] / s[0, 0]), models.least_squares(s)) for m, s in sums.items()]
    terms = spark.createDataFrame(fits, "measure string, n_train long, mean double, terms array<double>")
    linear = models.linear_value([F.col("terms")[i] for i in range(len(inputs) + 1)], [F.col(c) for c in inputs])
    scored = rows.where("is_test").join(terms, "measure").withColumn("linear", linear)
    return scored.groupBy("measure").agg(
        F.first("n_train").alias("n_train"),
        F.count(F.lit(1)).alias("n_test"),
        *diagnostics.error_metrics(label, "linear"),
        diagnostics.error_metrics(label, "mean")[0].alias("mean_rmse"),
    )


def next_game_forecast(lines: DataFrame) -> DataFrame:
    """Points of each player's next game, against every opponent they have met, at home and away.

    ``lines`` holds one line per player and game. Least squares is fitted on
    features of earlier games; the next game's features are the player's form and
    their form against the opponent as of the latest game. Pairs without a full form are left out.
    """
    inputs, label = schemas.POINTS_FEATURES, schemas.POINTS_LABEL
    past = features.feature_table(lines, lag=1).where(F.col("GAME_DATE").isNotNull())
    rows = features.complete_model_rows(past).withColumn("_all", F.lit("all"))
    sums = models.product_sums(rows, inputs, label, "_all")
    lately = [c for c in inputs if c in features.PLAYER_FORM]
    against = ["pointsVsOpponentLast3", "minutesVsOpponentLast3"]
    needed = ["PlayerId", "PlayerName", "row_id", "GAME_DATE", features.OPPONENT, *lately, *against]
    table = cut_lineage(features.feature_table(lines).select(*needed))
    form = features.current_form_snapshot(table, lately).withColumnRenamed("GAME_DATE", "last_game_date")
    met = features.opponent_form_snapshot(table).drop("GAME_DATE", "row_id")
    known = form.join(met, "PlayerId").na.drop(subset=[c for c in inputs if c != "isHomeGame"])
    terms = models.least_squares(sums["all"]) if sums else [0.0] * (len(inputs) + 1)

    def points(home: float) -> Column:
        return models.linear_value(terms, [F.lit(home) if c == "isHomeGame" else F.col(c) for c in inputs])

    return known.where(F.lit(bool(sums))).select(
        "PlayerId",
        features.OPPONENT,
        "PlayerName",
        "last_game_date",
        points(1.0).alias("points_home"),
        points(0.0).alias("points_away"),
    )


def _linear_fit(rows: DataFrame, inputs: Sequence[str], label: str) -> np.ndarray | None:
    """``product_sums`` of all rows, in which no input is missing; None without rows."""
    return models.product_sums(rows.withColumn("_all", F.lit("all")), inputs, label, "_all").get("all")


COMPARISON = "model string, n_train long, n_test long, rmse double, mae double"


def opponent_defence_report(lines: DataFrame) -> DataFrame:
    """Whether it helps the leak-free baseline to know what the opponent has lately allowed.

    ``lines`` holds one line per player and game. Least squares is fitted to the same training
    rows with the points models' features (``form``) and with ``opponentAllowedRate``
    beside them (``form_and_defence``). No rows if there is nothing to learn from.
    """
    spark, label, rate = lines.sparkSession, schemas.POINTS_LABEL, "opponentAllowedRate"
    inputs = [*schemas.POINTS_FEATURES, rate]
    needed = ["row_id", "PlayerId", "PlayerName", "GAME_DATE", features.OPPONENT, "MIN", label, *schemas.POINTS_FEATURES]
    table = cut_lineage(features.feature_table(lines, lag=1).select(*needed))
    dated = features.complete_model_rows(table.where(F.col("GAME_DATE").isNotNull()), keep=["GAME_DATE", features.OPPONENT])
    allowed = features.opponent_allowed_rate(table)
    rows = dated.withColumn("_day", F.to_date("GAME_DATE")).join(allowed, [features.OPPONENT, "_day"]).dropna(subset=[rate])
    split = cut_lineage(exact_hash_split(cut_lineage(rows), "row_id", SPLIT_SEED, TEST_SHARE))
    sums = _linear_fit(split.where(~F.col("is_test")), inputs, label)
    schema = f"{COMPARISON}, rate_coefficient double"
    if sums is None:
        return spark.createDataFrame([], schema)
    both = models.least_squares(sums)
    without = models.least_squares(np.delete(np.delete(sums, len(inputs), 0), len(inputs), 1))
    found = []
    for name, terms, columns in (("form", without, inputs[:-1]), ("form_and_defence", both, inputs)):
        scored = split.where("is_test").withColumn("_linear", models.linear_value(terms, [F.col(c) for c in columns]))
        errors = scored.agg(F.count(F.lit(1)), *diagnostics.error_metrics(label, "_linear")).first()
        found.append((name, int(sums[0, 0]), *errors, terms[-1] if columns is inputs else None))
    return spark.createDataFrame(found, schema)


# From the fullest model to the one whose features every game has.
FALLBACKS = {
    "full": schemas.POINTS_FEATURES,
    "form": ["pointsLast10", "minutesLast10", "pointsPerMinuteLast10", "isHomeGame"],
    "career": ["careerPointsPerMinute", "careerMinutes", "isHomeGame"],
    "home": ["isHomeGame"],
}


def fallback_predictions(lines: DataFrame) -> DataFrame:
    """Points of every held-out game, by the fullest of four linear models whose features are known.

    ``lines`` holds one line per player and game. Games without a date, points or
    a home flag are left out. Each model learns from all training rows that have
    its features; without any, its predictions are null.
    """
    label = schemas.POINTS_LABEL
    table = features.feature_table(lines, lag=1).dropna(subset=["GAME_DATE", "isHomeGame"])
    form = [c for c in schemas.POINTS_FEATURES if c != "isHomeGame"]
    points = as_double(label).alias(label)
    rows = table.select("row_id", "PlayerId", "isHomeGame", *form, points).dropna(subset=[label])
    rows = rows.join(features.career_means(lines, "PlayerId"), "row_id")
    split = cut_lineage(exact_hash_split(cut_lineage(rows), "row_id", SPLIT_SEED, TEST_SHARE))
    model, predicted = F.lit(None).cast("string"), F.lit(None).cast("double")
    for name, inputs in reversed(FALLBACKS.items()):
        sums = _linear_fit(split.where(~F.col("is_test")).dropna(subset=inputs), inputs, label)
        value = F.lit(None) if sums is None else models.linear_value(models.least_squares(sums), [F.col(c) for c in inputs])
        known = reduce(Column.__and__, [F.col(c).isNotNull() for c in inputs])
        model, predicted = F.when(known, name).otherwise(model), F.when(known, value).otherwise(predicted)
    return split.where("is_test").select(
        "row_id", "PlayerId", model.alias("model"), F.col(label).alias("actual"), predicted.alias("predicted")
    )


def two_stage_comparison(
    lines: DataFrame,
    points: models.BoostingParams = models.POINTS_BOOSTING,
    stages: models.BoostingParams = models.STAGE_BOOSTING,
) -> DataFrame:
    """Errors of the linear, the boosted and the two-stage model on the same held-out games.

    ``lines`` holds one line per player and game. Only games that have every
    feature of all three models count, so that they learn from the same rows too.
    """
    inputs, label = schemas.POINTS_FEATURES, schemas.POINTS_LABEL
    aligned = features.aligned_rows(features.two_stage_history(lines, "PlayerId"))
    form = features.complete_model_rows(features.feature_table(lines, lag=1))
    rows = aligned.join(form.select("row_id", *[c for c in inputs if c != "isHomeGame"]), "row_id")
    data = TwoStageData(cut_lineage(exact_hash_split(cut_lineage(rows), "row_id", SPLIT_SEED, TEST_SHARE)))
    linear = models.fit_linear(data.train, inputs, label, "linear")
    boosted = models.fit_boosted(data.train, inputs, label, points, "boosted")
    scored = models.predict(boosted, models.predict(linear, data.test, "linear"), "boosted")
    scored = cut_lineage(models.predict_two_stage(fit_two_stage(data, stages), scored))
    n_train, found = data.train.count(), []
    for name, predicted in (("linear", "linear"), ("boosted", "boosted"), ("two_stage", "points_pred")):
        errors = scored.agg(F.count(F.lit(1)), *diagnostics.error_metrics(label, predicted)).first()
        found.append((name, n_train, *errors))
    return lines.sparkSession.createDataFrame(found, COMPARISON)
