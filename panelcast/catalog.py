"""Ready-to-run jobs over a landing zone laid out as ``<root>/<table>.parquet``.

Every function takes ``(spark, root)`` and returns a DataFrame. Jobs that also
write tables or models take ``output``, a new folder for them, which any reader
can open; by default that is a new folder under ``panelcast`` in the warehouse
(see ``panelcast.session.output_folder``). Every call does its whole work on the
tables as they are then.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast import schemas
from panelcast.functions import columns as C
from panelcast.operators.ewm import ewm_scan, span_alpha
from panelcast.operators.history import positions
from panelcast.operators.split import approx_hash_split
from panelcast.operators.validate import broken_rules
from panelcast.plans import diagnostics, features, models, reports
from panelcast.session import cut_lineage, output_folder, write_parquet
from panelcast.sources import export, extracts, landed_csv, tables


# ---------------------------------------------------------------- ingest


def ingest_game_logs(
    spark: SparkSession,
    root: str,
    output: str | None = None,
    seasons: Sequence[str] = schemas.DEFAULT_SEASONS,
) -> DataFrame:
    """Write the raw log of the given seasons for active players; return it read back."""
    raw = extracts.ingest_game_logs(tables.game_logs(spark, root), tables.roster(spark, root), seasons)
    written = write_parquet(raw, output_folder(spark, output, "raw_log"), ["season"])
    return extracts.read_raw_log(spark, written.path)


def latest_game_lines(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Write the raw log with one line per player and game, the last that landed; return it read back."""
    raw = extracts.ingest_game_logs(tables.game_logs(spark, root), tables.roster(spark, root))
    folder = output_folder(spark, output, "latest_game_lines")
    written = write_parquet(extracts.latest_game_lines(raw), folder, ["season"])
    return extracts.read_raw_log(spark, written.path)


def ingest_gaps(spark: SparkSession, root: str) -> DataFrame:
    return extracts.ingest_gaps(
        tables.roster(spark, root), tables.game_logs(spark, root), tables.fetch_log(spark, root)
    )


def refetch_plan(spark: SparkSession, root: str) -> DataFrame:
    """The player-seasons that the fetcher must request again, and why."""
    classified = landed_csv.classify_lines(tables.landed_csv(spark, root))
    return extracts.refetch_plan(ingest_gaps(spark, root), classified)


def active_roster(spark: SparkSession, root: str) -> DataFrame:
    return extracts.active_roster(tables.roster(spark, root))


def attach_player(spark: SparkSession, root: str) -> DataFrame:
    stamped = extracts.attach_player(tables.game_logs(spark, root), tables.roster(spark, root))
    return stamped.select("row_id", "Player_ID", "PlayerId", "PlayerName")


def parse_landed_csv(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Accepted typed rows of the landed CSV lines; rejected lines go to a quarantine table."""
    classified = cut_lineage(landed_csv.classify_lines(tables.landed_csv(spark, root)))
    write_parquet(landed_csv.quarantined_lines(classified), output_folder(spark, output, "csv_quarantine"))
    return landed_csv.accepted_rows(classified)


def union_extracts(spark: SparkSession, root: str) -> DataFrame:
    classified = landed_csv.classify_lines(tables.landed_csv(spark, root))
    return export.union_extracts(tables.game_logs(spark, root), landed_csv.accepted_rows(classified))


def current_extracts(spark: SparkSession, root: str) -> DataFrame:
    return extracts.current_extracts(tables.game_logs(spark, root))


def validate_game_logs(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Broken rules per line; the flagged lines go to a quarantine table, whole and with their rules."""
    logs = tables.game_logs(spark, root)
    flagged = cut_lineage(broken_rules(logs, tables.roster(spark, root)))
    rules = flagged.groupBy("row_id").agg(F.sort_array(F.collect_set("rule")).alias("rules"))
    write_parquet(logs.join(rules, "row_id"), output_folder(spark, output, "log_quarantine"))
    return flagged


def fetch_error_summary(spark: SparkSession, root: str) -> DataFrame:
    return extracts.fetch_error_summary(tables.fetch_log(spark, root))


def repeated_game_lines(spark: SparkSession, root: str) -> DataFrame:
    return extracts.repeated_game_lines(tables.game_logs(spark, root))


def extract_manifest(spark: SparkSession, root: str) -> DataFrame:
    return extracts.extract_manifest(tables.game_logs(spark, root))


def shared_player_names(spark: SparkSession, root: str) -> DataFrame:
    return extracts.shared_player_names(tables.roster(spark, root))


# ---------------------------------------------------------------- column rules


def parse_game_date(spark: SparkSession, root: str) -> DataFrame:
    logs = tables.game_logs(spark, root)
    return logs.select("row_id", "GAME_DATE", C.parse_game_date("GAME_DATE").alias("parsed_date"))


def home_flag(spark: SparkSession, root: str) -> DataFrame:
    return tables.game_logs(spark, root).select("row_id", "MATCHUP", C.home_flag("MATCHUP").alias("isHomeGame"))


def extract_opponent(spark: SparkSession, root: str) -> DataFrame:
    return tables.game_logs(spark, root).select(
        "row_id", "MATCHUP", C.extract_opponent("MATCHUP").alias("opponentTeamAbbreviation")
    )


def ratio_or_zero(spark: SparkSession, root: str) -> DataFrame:
    return tables.game_logs(spark, root).select("row_id", C.ratio_or_zero("PTS", "MIN").alias("pointsPerMinute"))


def ratio_or_null(spark: SparkSession, root: str) -> DataFrame:
    return tables.game_logs(spark, root).select(
        "row_id",
        C.ratio_or_null("PTS", "MIN").alias("pointsPerMinute"),
        C.ratio_or_null("FGA", "MIN").alias("usagePerMinute"),
    )


def null_non_finite(spark: SparkSession, root: str) -> DataFrame:
    return tables.game_logs(spark, root).select(
        "row_id", *[C.null_non_finite(c).alias(c) for c in ("MIN", "FG_PCT", "FG3_PCT", "FT_PCT")]
    )


# ---------------------------------------------------------------- histories over every landed line


def _dated_logs(spark: SparkSession, root: str) -> DataFrame:
    return features.with_measures(features.game_context(tables.game_logs(spark, root)))


def chronological_order(spark: SparkSession, root: str) -> DataFrame:
    logs = tables.game_logs(spark, root).select(
        "row_id", "Player_ID", C.parse_game_date("GAME_DATE").alias("game_date")
    )
    placed = positions(logs, [("_pos", ["Player_ID"])], "game_date")
    return placed.select("row_id", "Player_ID", "game_date", (F.col("_pos") + 1).alias("game_number"))


def _player_windows(spark: SparkSession, root: str) -> DataFrame:
    return features.add_player_windows(_dated_logs(spark, root), "Player_ID")


def previous_game_values(spark: SparkSession, root: str) -> DataFrame:
    return _player_windows(spark, root).select("row_id", "Player_ID", "prevPoints", "prevMinutes")


def next_game_points(spark: SparkSession, root: str) -> DataFrame:
    return _player_windows(spark, root).select("row_id", "Player_ID", "pointsNextGame")


def rolling_means(spark: SparkSession, root: str) -> DataFrame:
    return _player_windows(spark, root).select(
        "row_id", "Player_ID", "pointsLast5", "minutesLast5", "pointsLast10", "minutesLast10"
    )


def rolling_rate(spark: SparkSession, root: str) -> DataFrame:
    return _player_windows(spark, root).select("row_id", "Player_ID", "pointsPerMinuteLast5", "pointsPerMinuteLast10")


def opponent_rolling_means(spark: SparkSession, root: str) -> DataFrame:
    met = features.add_opponent_windows(_dated_logs(spark, root), "Player_ID")
    return met.select(
        "row_id", "Player_ID", "opponentTeamAbbreviation", "pointsVsOpponentLast3", "minutesVsOpponentLast3"
    )


def rolling_form_by_season(spark: SparkSession, root: str) -> DataFrame:
    """Rolling form across seasons, as the models use it, beside form that starts anew with each season."""
    return features.rolling_form_by_season(tables.game_logs(spark, root))


def _history(spark: SparkSession, root: str) -> DataFrame:
    return features.two_stage_history(tables.game_logs(spark, root))


def ewm_mean(spark: SparkSession, root: str) -> DataFrame:
    logs = tables.game_logs(spark, root).select(
        "row_id",
        "Player_ID",
        C.parse_game_date("GAME_DATE").alias("game_date"),
        C.ratio_or_null("PTS", "MIN").alias("_ppm"),
        C.ratio_or_null("FGA", "MIN").alias("_upm"),
        C.as_double("MIN").alias("_min"),
    )
    placed = cut_lineage(positions(logs, [("_pos", ["Player_ID"])], "game_date"))
    smoothed = ewm_scan(
        placed,
        ["Player_ID"],
        "_pos",
        {
            "ewmPointsPerMinuteNow": F.col("_ppm"),
            "ewmUsagePerMinuteNow": F.col("_upm"),
            "ewmMinutesNow": F.col("_min"),
        },
        span_alpha(features.EWM_SPAN),
    )
    return smoothed.select("row_id", "Player_ID", "ewmPointsPerMinuteNow", "ewmUsagePerMinuteNow", "ewmMinutesNow")


def lagged_ewm(spark: SparkSession, root: str) -> DataFrame:
    return _history(spark, root).select("row_id", "Player_ID", "ewmPointsPerMinute", "ewmUsagePerMinute", "ewmMinutes")


def lagged_expanding_mean(spark: SparkSession, root: str) -> DataFrame:
    placed = features.placed_measures(tables.game_logs(spark, root))
    return features.add_career_means(placed).select("row_id", "Player_ID", "careerPointsPerMinute", "careerMinutes")


def lagged_rolling_std(spark: SparkSession, root: str) -> DataFrame:
    placed = features.placed_measures(tables.game_logs(spark, root))
    return features.add_minutes_volatility(placed).select("row_id", "Player_ID", "minutesStdLast5")


def minutes_volatility_report(spark: SparkSession, root: str) -> DataFrame:
    """Per player and season, how volatile the minutes were that the minutes model sees."""
    return features.minutes_volatility_report(tables.game_logs(spark, root), tables.roster(spark, root))


def efficiency_features(spark: SparkSession, root: str) -> DataFrame:
    return features.efficiency_features(_history(spark, root))


def minutes_features(spark: SparkSession, root: str) -> DataFrame:
    return features.minutes_features(_history(spark, root))


def aligned_two_stage_rows(spark: SparkSession, root: str) -> DataFrame:
    data = _two_stage_data(spark, root)
    return data.rows.select("row_id", "Player_ID", "is_test", "PTS", "pointsPerMinute", "MIN")


# ---------------------------------------------------------------- feature tables


def _feature_table_job(spark: SparkSession, root: str, lag: int, folder: str) -> DataFrame:
    raw = extracts.ingest_game_logs(tables.game_logs(spark, root), tables.roster(spark, root))
    written = write_parquet(features.feature_table(raw, lag=lag), folder)
    return spark.read.schema(schemas.FEATURE_TABLE).parquet(written.path)


def build_feature_table(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Landed extracts to the written feature table (current game inside every window)."""
    return _feature_table_job(spark, root, 0, output_folder(spark, output, "feature_table"))


def leak_free_feature_table(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """The feature table with every window shifted one game back."""
    return _feature_table_job(spark, root, 1, output_folder(spark, output, "leak_free_feature_table"))


def export_feature_csv(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Write the feature table as CSV and return it read back, after checking that nothing changed."""
    raw = extracts.ingest_game_logs(tables.game_logs(spark, root), tables.roster(spark, root))
    table = cut_lineage(features.feature_table(raw))
    return export.export_and_read_back(table, output_folder(spark, output, "feature_csv"))


def _feature_rows(spark: SparkSession, root: str) -> DataFrame:
    raw = extracts.ingest_game_logs(tables.game_logs(spark, root), tables.roster(spark, root))
    return features.feature_table(raw)


def current_form_snapshot(spark: SparkSession, root: str) -> DataFrame:
    return features.current_form_snapshot(_feature_rows(spark, root))


def opponent_form_snapshot(spark: SparkSession, root: str) -> DataFrame:
    return features.opponent_form_snapshot(_feature_rows(spark, root))


def _games(spark: SparkSession, root: str) -> DataFrame:
    """What form and models are made of, with one line per player and game."""
    raw = extracts.ingest_game_logs(tables.game_logs(spark, root), tables.roster(spark, root))
    return extracts.latest_game_lines(raw, schemas.MEASURED_COLUMNS)


def home_away_split(spark: SparkSession, root: str) -> DataFrame:
    raw = _games(spark, root)
    return features.home_away_split(raw.withColumn("isHomeGame", C.home_flag("MATCHUP")))


def season_scoring_summary(spark: SparkSession, root: str) -> DataFrame:
    return features.season_scoring_summary(_games(spark, root))


# ---------------------------------------------------------------- points models


def _points(spark: SparkSession, root: str, lag: int = 0) -> reports.PointsData:
    return reports.points_data(tables.game_logs(spark, root), tables.roster(spark, root), lag=lag)


_COMPLETE_COLUMNS = ["row_id", "PlayerId", "PlayerName", *schemas.POINTS_FEATURES, "PTS"]


def complete_model_rows(spark: SparkSession, root: str) -> DataFrame:
    return features.complete_model_rows(_feature_rows(spark, root)).select(*_COMPLETE_COLUMNS)


def holdout_split(spark: SparkSession, root: str) -> DataFrame:
    return _points(spark, root).rows.select("row_id", "PlayerId", "is_test")


def approx_holdout_split(spark: SparkSession, root: str) -> DataFrame:
    rows = complete_model_rows(spark, root)
    return approx_hash_split(rows, "row_id", reports.SPLIT_SEED, reports.TEST_SHARE).select(
        "row_id", "PlayerId", "is_test"
    )


def linear_fit(spark: SparkSession, root: str) -> DataFrame:
    model = reports.linear_model(_points(spark, root))
    return models.linear_coefficients(model, schemas.POINTS_FEATURES, spark)


def _predictions(data: reports.PointsData, model: str = "linear") -> DataFrame:
    """Scored test rows of a newly fitted ``linear`` or ``boosted`` model."""
    fit = {"linear": reports.linear_model, "boosted": reports.boosted_model}[model]
    return reports.test_predictions(fit(data), data)


def linear_test_predictions(spark: SparkSession, root: str) -> DataFrame:
    return _predictions(_points(spark, root)).select("row_id", "PlayerId", "PlayerName", "actual", "predicted")


def boosted_fit(spark: SparkSession, root: str) -> DataFrame:
    return _predictions(_points(spark, root), "boosted").select("row_id", "PlayerId", "actual", "predicted")


def coefficient_importance(spark: SparkSession, root: str) -> DataFrame:
    return diagnostics.coefficient_importance(linear_fit(spark, root))


def permutation_importance(spark: SparkSession, root: str) -> DataFrame:
    data = _points(spark, root)
    model = reports.boosted_model(data)
    return diagnostics.permutation_importance(model, data.train, schemas.POINTS_FEATURES, schemas.POINTS_LABEL)


def actual_vs_predicted(spark: SparkSession, root: str) -> DataFrame:
    preds = cut_lineage(_predictions(_points(spark, root)))
    return diagnostics.with_extent(preds.select("row_id", "PlayerId", "actual", "predicted"))


def player_case_study(
    spark: SparkSession, root: str, name: str = reports.CASE_STUDY_PLAYER, model: str = "linear"
) -> DataFrame:
    """Held-out games of the players called ``name`` under the ``linear`` or ``boosted`` model."""
    return diagnostics.player_case_study(cut_lineage(_predictions(_points(spark, root), model)), name)


def calibration_bins(spark: SparkSession, root: str) -> DataFrame:
    return diagnostics.calibration_bins(cut_lineage(_predictions(_points(spark, root))))


def per_player_error(spark: SparkSession, root: str) -> DataFrame:
    return diagnostics.per_player_error(_predictions(_points(spark, root)))


def model_comparison(spark: SparkSession, root: str) -> DataFrame:
    data = _points(spark, root)
    both = [_predictions(data, m).withColumn("model", F.lit(m)) for m in ("linear", "boosted")]
    return both[0].unionByName(both[1]).groupBy("model").agg(F.count(F.lit(1)).alias("n_test"), *diagnostics.error_metrics())


def _report(spark: SparkSession, root: str, run: Callable[..., DataFrame], lag: int, folder: str) -> DataFrame:
    return run(tables.game_logs(spark, root), tables.roster(spark, root), folder, lag=lag)


def linear_points_report(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    return _report(spark, root, reports.linear_points_report, 0, output_folder(spark, output, "linear_report"))


def leak_free_linear_report(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    return _report(spark, root, reports.linear_points_report, 1, output_folder(spark, output, "leak_free_linear_report"))


def boosted_points_report(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    return _report(spark, root, reports.boosted_points_report, 0, output_folder(spark, output, "boosted_report"))


def leak_free_boosted_report(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """The boosted report on features of earlier games only, with its importance and case study."""
    return _report(spark, root, reports.boosted_points_report, 1, output_folder(spark, output, "leak_free_boosted_report"))


def season_backtest(
    spark: SparkSession, root: str, params: models.BoostingParams = models.POINTS_BOOSTING
) -> DataFrame:
    """Errors on each season of models fitted on the seasons before it."""
    return reports.season_backtest(cut_lineage(_games(spark, root)), params)


def other_measures_report(spark: SparkSession, root: str, measures: Sequence[str] = ("REB", "AST")) -> DataFrame:
    """How well recent form predicts other measures than points."""
    return reports.other_measures_report(tables.game_logs(spark, root), tables.roster(spark, root), measures)


def next_game_forecast(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Write the points forecast of every player's next game; return it read back."""
    forecast = reports.next_game_forecast(cut_lineage(_games(spark, root)))
    written = write_parquet(forecast, output_folder(spark, output, "next_game_forecast"))
    return spark.read.schema(forecast.schema).parquet(written.path)


def feature_drift_report(spark: SparkSession, root: str) -> DataFrame:
    """How far each model feature, and points, moved from season to season: when to fit the models anew."""
    table = features.feature_table(cut_lineage(_games(spark, root)), lag=1)
    return features.feature_drift(table, [*schemas.POINTS_FEATURES, schemas.POINTS_LABEL])


def opponent_defence_report(spark: SparkSession, root: str) -> DataFrame:
    """The leak-free baseline with and without what the opponent has lately allowed all players."""
    return reports.opponent_defence_report(cut_lineage(_games(spark, root)))


def fallback_predictions(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Predict every held-out game, with simpler models for players without a full history.

    Writes ``<output>/predictions``, which is returned read back, and the number of
    games and the errors of each model to ``<output>/errors``.
    """
    folder = output_folder(spark, output, "fallback_predictions")
    found = reports.fallback_predictions(cut_lineage(_games(spark, root)))
    written = spark.read.schema(found.schema).parquet(write_parquet(found, f"{folder}/predictions").path)
    errors = written.groupBy("model").agg(F.count(F.lit(1)).alias("n_test"), *diagnostics.error_metrics())
    write_parquet(errors, f"{folder}/errors")
    return written


# ---------------------------------------------------------------- two-stage model


def two_stage_comparison(
    spark: SparkSession,
    root: str,
    points: models.BoostingParams = models.POINTS_BOOSTING,
    stages: models.BoostingParams = models.STAGE_BOOSTING,
) -> DataFrame:
    """The linear, boosted and two-stage models on the same held-out games."""
    return reports.two_stage_comparison(cut_lineage(_games(spark, root)), points, stages)


def _two_stage_data(spark: SparkSession, root: str) -> reports.TwoStageData:
    return reports.two_stage_data(tables.game_logs(spark, root))


def _two_stage(spark: SparkSession, root: str):
    data = _two_stage_data(spark, root)
    return data, reports.fit_two_stage(data)


def rate_model_fit(spark: SparkSession, root: str) -> DataFrame:
    data = _two_stage_data(spark, root)
    model = models.fit_boosted(data.train, schemas.RATE_FEATURES, schemas.RATE_LABEL, models.STAGE_BOOSTING, "rate_pred")
    scored = models.predict(model, data.test, "rate_pred")
    return scored.select("row_id", F.col("pointsPerMinute").alias("actual_rate"), "rate_pred")


def minutes_model_fit(spark: SparkSession, root: str) -> DataFrame:
    data, label = _two_stage_data(spark, root), schemas.MINUTES_LABEL
    model = models.fit_boosted(data.train, schemas.MINUTES_FEATURES, label, models.STAGE_BOOSTING, "minutes_pred")
    scored = models.predict(model, data.test, "minutes_pred")
    return scored.select("row_id", F.col("MIN").alias("actual_minutes"), "minutes_pred")


def two_stage_predictions(spark: SparkSession, root: str) -> DataFrame:
    data, model = _two_stage(spark, root)
    return reports.two_stage_predictions(model, data)


def error_decomposition(spark: SparkSession, root: str) -> DataFrame:
    data, model = _two_stage(spark, root)
    return reports.error_decomposition(reports.two_stage_predictions(model, data))


def reload_two_stage_models(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Save both stage models, load them back and diff their test predictions."""
    data, model = _two_stage(spark, root)
    folder = output_folder(spark, output, "two_stage_models")
    model.save(folder)
    again = models.TwoStageModel.load(folder)
    fitted = reports.two_stage_predictions(model, data).select("row_id", "rate_pred", "minutes_pred")
    reloaded = reports.two_stage_predictions(again, data).select(
        "row_id", F.col("rate_pred").alias("_r2"), F.col("minutes_pred").alias("_m2")
    )
    return fitted.join(reloaded, "row_id").select(
        "row_id",
        (F.col("_r2") - F.col("rate_pred")).alias("rate_diff"),
        (F.col("_m2") - F.col("minutes_pred")).alias("minutes_diff"),
    )


def two_stage_points_report(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    folder = output_folder(spark, output, "two_stage_models")
    return reports.two_stage_points_report(tables.game_logs(spark, root), tables.roster(spark, root), folder)
