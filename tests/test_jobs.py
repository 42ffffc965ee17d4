"""Jobs that keep outputs: readable folders, fresh results, interrupted streams and fits that repeat."""

from __future__ import annotations

import os
import tempfile

import histories
import numpy as np
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from panelcast import catalog, schemas
from panelcast.plans import diagnostics, features, models
from panelcast.sources import landed_csv, tables


@pytest.fixture
def folder():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


@pytest.fixture
def root(data_root):
    return os.path.join(data_root, "sf0.001")


def test_results_follow_the_landed_tables(spark, root, folder):
    for name, share in (("first", 3), ("second", 2)):
        logs = tables.game_logs(spark, root).where(F.col("Player_ID") % share == 0)
        logs.write.mode("append").parquet(f"{folder}/game_logs.parquet")
        tables.roster(spark, root).write.parquet(f"{folder}/roster-{name}.parquet")
        if name == "first":
            tables.roster(spark, root).write.parquet(f"{folder}/roster.parquet")
            before = catalog.complete_model_rows(spark, folder).count()
    assert catalog.complete_model_rows(spark, folder).count() > before > 0


def test_outputs_are_plain_folders_that_no_run_overwrites(spark, root, folder):
    whole = catalog.ingest_game_logs(spark, root, output=f"{folder}/log").count()
    assert spark.read.parquet(f"{folder}/log").count() == whole
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        catalog.ingest_game_logs(spark, root, output=f"{folder}/log", seasons=["2023-24"])
    assert spark.read.parquet(f"{folder}/log").count() == whole
    # Without a folder of its own, each run gets a new one.
    seasons = [catalog.ingest_game_logs(spark, root, seasons=[s]).select("season").distinct() for s in schemas.DEFAULT_SEASONS[:2]]
    assert [r.collect()[0][0] for r in seasons] == list(schemas.DEFAULT_SEASONS[:2])


def test_long_csv_fields_are_sorted_out(spark):
    """Lines made up for the test: a long quoted field, one full of doubled quotes, and one that never ends."""
    fields = [""] * len(schemas.RAW_CSV_FIELDS)
    names = [name for name, _ in schemas.RAW_CSV_FIELDS]
    lines = []
    for text in (f'"{"x," * 150_000}"', f'"{chr(34) * 100_000}"', f'"{"x" * 300_000}'):
        fields[names.index("PlayerName")] = text
        lines.append(",".join(fields))
    rows = [(i, "raw/season=2023-24/a.csv", i + 2, line) for i, line in enumerate(lines)]
    good, bad = landed_csv.parse_landed_csv(spark.createDataFrame(rows, schemas.LANDED_CSV))
    assert sorted(len(r["PlayerName"]) for r in good.collect()) == [50_000, 300_000]
    assert [r["reason"] for r in bad.collect()] == ["unbalanced_quote"]


# Players whose games landed again in a later month.
FETCHED_AGAIN = (11000000000013, 11000000000261)


def changes(before, after):
    """Window features that differ between two states of the feature table, both indexed by row_id."""
    found = {}
    for row_id in before.index.intersection(after.index):
        for name in features.WINDOW_COLUMNS:
            old, new = before.at[row_id, name], after.at[row_id, name]
            if np.isnan(old) != np.isnan(new) or abs(old - new) > 1e-9 * max(abs(old), abs(new)):
                found[row_id, name] = (old, new)
    return found


def test_fits_do_not_depend_on_the_partitions_of_their_input(spark):
    rows = spark.range(70_000).select(
        (F.xxhash64("id") % 1000).cast("double").alias("x"), (F.xxhash64("id", F.lit(1)) % 777).cast("double").alias("z")
    )
    rows = rows.withColumn("y", F.col("x") * 2 + F.abs("z"))
    params = models.BoostingParams(trees=3)
    fits = [models.fit_boosted(rows.repartition(n), ["x", "z"], "y", params).stages[-1].toDebugString for n in (3, 11)]
    assert fits[0].split("\n", 1)[1] == fits[1].split("\n", 1)[1]


def test_permutation_importance_of_an_unused_feature_is_zero(spark):
    rows = spark.range(500).select(
        F.col("id").alias("row_id"), F.rand(1).alias("used"), F.lit(1.0).alias("flat"), F.rand(2).alias("other")
    )
    rows = rows.withColumn("y", F.col("used") * 10)
    model = models.fit_boosted(rows, ["used", "flat"], "y", models.BoostingParams(trees=5))
    found = diagnostics.permutation_importance(model, rows, ["used", "flat"], "y", repeats=3)
    importance = {r["feature"]: r["importance"] for r in found.collect()}
    assert importance["flat"] == 0 and importance["used"] > 0.5
