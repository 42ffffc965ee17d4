"""Model diagnostics returned as DataFrames: errors, importance, calibration, case studies."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.operators.ordinals import hash_ranks
from panelcast.session import cut_lineage

TOP_N = 15


def error_metrics(actual: str = "actual", predicted: str = "predicted") -> list[Column]:
    """rmse and mae aggregate expressions over scored rows."""
    err = F.col(actual) - F.col(predicted)
    return [
        F.sqrt(F.avg(err * err)).alias("rmse"),
        F.avg(F.abs(err)).alias("mae"),
    ]


def rank_importance(df: DataFrame, top_n: int = TOP_N) -> DataFrame:
    """Rank (feature, importance) rows by importance descending, ties by name; keep top_n.

    The table has one row per model feature, so one ordered window is cheap.
    """
    w = Window.orderBy(F.col("importance").desc_nulls_last(), F.col("feature").asc())
    ranked = df.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= top_n).select("feature", "importance", "rank")


def coefficient_importance(terms: DataFrame, top_n: int = TOP_N) -> DataFrame:
    """|coefficient| of every non-intercept term, ranked. Nothing is standardised."""
    feats = terms.where(F.col("term") != "intercept").select(
        F.col("term").alias("feature"), F.abs("coefficient").alias("importance")
    )
    return rank_importance(feats, top_n)


def permutation_importance(
    model: PipelineModel,
    train: DataFrame,
    features: Sequence[str],
    label: str,
    repeats: int = 10,
    seed: int = 42,
    top_n: int = TOP_N,
    key: str = "row_id",
) -> DataFrame:
    """Mean drop in R^2 on training rows when one feature is permuted, over ``repeats`` shuffles.

    Each repeat pairs the rows with a uniformly random permutation of them:
    recipients are ranked by one seeded hash of the key, donors by another
    seeded per repeat, and each recipient meets the donor with its rank. One
    feature at a time then takes the donor's value. All variants are scored
    and aggregated in one plan. Only donors are shuffled once per repeat; a recipient
    is sent once and meets its donors of all repeats.
    The importance sums per-row differences of squared errors, so a feature
    the model ignores scores exactly 0. Null when the label has no variance.
    """
    features = list(features)
    cols = [key, *features, label]
    base = cut_lineage(
        model.transform(train.select(*[F.col(c) if c == key else F.col(c).cast("double") for c in cols]))
        .drop("features")
        .withColumnRenamed("prediction", "_base_pred")
    )
    stats = base.agg(F.avg(label).alias("mean"), F.count(F.lit(1)).alias("n")).first()
    sst = base.agg(F.sum((F.col(label) - F.lit(stats["mean"])) ** 2)).first()[0] if stats["n"] else None

    shuffles = F.array(*map(F.lit, range(repeats)))
    recipients = hash_ranks(base, [], key, F.lit(f"{seed}:base"), out="_slot")
    donors = base.select(key, *[F.col(c).alias(f"_d{i}") for i, c in enumerate(features)])
    donors = donors.select("*", F.explode(shuffles).alias("r"))
    donors = hash_ranks(donors, ["r"], key, F.concat_ws(":", F.lit(seed), F.col("r")), out="_slot")
    paired = recipients.join(donors.drop(key), "_slot", "inner")
    # Only after the join does each pair of rows become one variant per feature.
    variants = paired.select("*", F.explode(F.array(*map(F.lit, range(len(features))))).alias("f"))
    permuted = variants.select(
        "f",
        "r",
        label,
        "_base_pred",
        *[F.when(F.col("f") == i, F.col(f"_d{i}")).otherwise(F.col(c)).alias(c) for i, c in enumerate(features)],
    )
    scored = model.transform(permuted).drop("features")
    delta = (F.col(label) - F.col("prediction")) ** 2 - (F.col(label) - F.col("_base_pred")) ** 2
    per_variant = scored.groupBy("f", "r").agg(F.sum(delta).alias("_dsse"))
    names = F.element_at(F.array(*[F.lit(c) for c in features]), F.col("f") + 1)
    if sst is None or sst == 0:
        importance = F.lit(None).cast("double")
    else:
        importance = F.avg(F.col("_dsse") / F.lit(float(sst)))
    per_feature = per_variant.groupBy("f").agg(importance.alias("importance")).select(
        names.alias("feature"), "importance"
    )
    return rank_importance(per_feature, top_n)


def with_extent(rows: DataFrame, actual: str = "actual", predicted: str = "predicted") -> DataFrame:
    """Add ``extent``: the largest actual or predicted value of the whole result."""
    top = rows.agg(F.greatest(F.max(actual), F.max(predicted))).first()[0]
    return rows.withColumn("extent", F.lit(top).cast("double"))


def calibration_bins(
    rows: DataFrame,
    bins: int = 10,
    actual: str = "actual",
    predicted: str = "predicted",
    accuracy: int = 10000,
) -> DataFrame:
    """Rows grouped into ``bins`` bins by approximate quantiles of the prediction.

    Cut points come from ``percentile_approx`` (rank error at most n/accuracy);
    a row's bin is 1 + the number of cut points at or below its prediction.
    """
    probs = [k / bins for k in range(1, bins)]
    cuts = rows.agg(F.percentile_approx(predicted, probs, accuracy)).first()[0] or []
    bin_no = F.lit(1)
    for c in cuts:
        bin_no = bin_no + F.when(F.col(predicted) >= F.lit(float(c)), 1).otherwise(0)
    binned = rows.withColumn("bin", bin_no.cast("int"))
    return binned.groupBy("bin").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(predicted).alias("mean_predicted"),
        F.avg(actual).alias("mean_actual"),
        F.min(predicted).alias("min_predicted"),
        F.max(predicted).alias("max_predicted"),
    )


def per_player_error(rows: DataFrame) -> DataFrame:
    """Held-out error by player: n_test, rmse, mae and mean actual and predicted points."""
    return rows.groupBy("PlayerId").agg(
        F.first("PlayerName").alias("PlayerName"),
        F.count(F.lit(1)).alias("n_test"),
        *error_metrics(),
        F.avg("actual").alias("mean_actual"),
        F.avg("predicted").alias("mean_predicted"),
    )


def player_case_study(test_rows: DataFrame, name: str) -> DataFrame:
    """One named player's held-out games with actual and predicted points.

    ``test_rows`` holds row_id, PlayerId, PlayerName, GAME_DATE, actual and
    predicted. The name matches exactly (case, accents and white space count),
    so every player id carrying it is included. Raises ValueError when no
    held-out row matches.
    """
    mine = test_rows.where(F.col("PlayerName") == F.lit(name))
    if mine.isEmpty():
        raise ValueError(f"no held-out games found for player {name!r}")
    return with_extent(mine.select("row_id", "PlayerId", "GAME_DATE", "actual", "predicted"))
