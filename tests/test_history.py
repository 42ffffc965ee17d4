"""History operators against pandas computed on the same panels.

Panels are built here with ties, missing dates, gaps and long histories; small
block sizes force the blocked and recursive paths that large players take.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from panelcast.operators.ewm import ewm_scan, span_alpha
from panelcast.operators.history import blocked_window, full_mean, full_stddev, positions, running_sums

SCHEMA = "row_id bigint, player bigint, day date, x double"


def _panel(seed: int, players: int = 6, max_len: int = 40, null_share: float = 0.2) -> pd.DataFrame:
    rng = np.random.default_rng(seed)
    rows = []
    rid = 0
    lengths = [1, 5, 6, 9, 10] + list(rng.integers(1, max_len, players))
    for p, n in enumerate(lengths):
        days = rng.integers(0, max(2, n // 2), n)
        for d in days:
            rid += 1
            x = None if rng.random() < null_share else float(rng.normal(10, 5))
            day = None if rng.random() < 0.05 else pd.Timestamp("2023-01-01") + pd.Timedelta(days=int(d))
            rows.append((int(rng.integers(0, 10**9)) * 1000 + rid, p, day, x))
    return pd.DataFrame(rows, columns=["row_id", "player", "day", "x"])


def _sorted(pdf: pd.DataFrame) -> pd.DataFrame:
    out = pdf.assign(_dn=pdf.day.isna()).sort_values(["player", "_dn", "day", "row_id"])
    return out.drop(columns="_dn").reset_index(drop=True)


def _spark_panel(spark, pdf: pd.DataFrame, partitions: int = 5):
    rows = [
        (int(r.row_id), int(r.player), None if pd.isna(r.day) else r.day.date(), None if pd.isna(r.x) else float(r.x))
        for r in pdf.itertuples()
    ]
    return spark.createDataFrame(rows, SCHEMA).repartition(partitions)


def _close(a, b) -> bool:
    if pd.isna(a) and pd.isna(b):
        return True
    return (not pd.isna(a)) and (not pd.isna(b)) and abs(a - b) <= 1e-9 * max(1.0, abs(a))


@pytest.mark.parametrize("seed,span", [(1, 4096), (2, 1), (3, 7)])
def test_positions_follow_history_order(spark, seed, span):
    pdf = _panel(seed)
    df = positions(_spark_panel(spark, pdf), [("pos", ["player"])], "day", span=span)
    got = {r.row_id: r.pos for r in df.collect()}
    exp = _sorted(pdf)
    exp["pos"] = exp.groupby("player").cumcount()
    assert got == dict(zip(exp.row_id, exp.pos))


def test_positions_ignore_partitioning(spark):
    pdf = _panel(3)
    a = {r.row_id: r.pos for r in positions(_spark_panel(spark, pdf, 1), [("pos", ["player"])], "day").collect()}
    b = {r.row_id: r.pos for r in positions(_spark_panel(spark, pdf, 7), [("pos", ["player"])], "day").collect()}
    assert a == b


@pytest.mark.parametrize("block", [11, 16, 8192])
def test_blocked_windows_match_pandas(spark, block):
    pdf = _panel(4, max_len=60)
    placed = positions(_spark_panel(spark, pdf), [("pos", ["player"])], "day")

    def build(w):
        return [
            ("m5", full_mean(F.col("x"), w, -4, 0)),
            ("m10_lag", full_mean(F.col("x"), w, -10, -1)),
            ("sd5", full_stddev(F.col("x"), w, -5, -1)),
            ("nxt", F.lead("x", 1).over(w)),
            ("prv", F.lag("x", 1).over(w)),
        ]

    got = blocked_window(placed, ["player"], "pos", back=10, ahead=1, build=build, block=block).toPandas()
    exp = _sorted(pdf)
    g = exp.groupby("player")["x"]
    exp["m5"] = g.transform(lambda s: s.rolling(5).mean())
    exp["m10_lag"] = g.transform(lambda s: s.rolling(10).mean().shift(1))
    exp["sd5"] = g.transform(lambda s: s.rolling(5).std().shift(1))
    exp["nxt"] = g.shift(-1)
    exp["prv"] = g.shift(1)
    merged = exp.merge(got, on="row_id", suffixes=("", "_g"))
    assert len(merged) == len(pdf)
    for c in ["m5", "m10_lag", "sd5", "nxt", "prv"]:
        assert all(_close(a, b) for a, b in zip(merged[c], merged[c + "_g"])), c


@pytest.mark.parametrize("block", [3, 8192])
def test_running_sums_match_cumsum(spark, block):
    pdf = _panel(5)
    placed = positions(_spark_panel(spark, pdf), [("pos", ["player"])], "day")
    got = running_sums(placed, ["player"], "pos", [("s", F.col("x"))], block=block).toPandas()
    exp = _sorted(pdf)
    exp["s"] = exp.groupby("player")["x"].transform(lambda s: s.fillna(0).cumsum())
    merged = exp.merge(got, on="row_id", suffixes=("", "_g"))
    assert all(_close(a, b) for a, b in zip(merged.s, merged.s_g))


def test_ewm_gap_example(spark):
    rows = [(i, 1, i, x) for i, x in enumerate([None, 10.0, None, 20.0, 30.0])]
    df = spark.createDataFrame(rows, "row_id bigint, player bigint, pos bigint, x double")
    got = ewm_scan(df, ["player"], "pos", {"m": F.col("x")}, span_alpha(10)).orderBy("pos").toPandas()
    assert got.m.isna().tolist() == [True, False, False, False, False]
    assert np.allclose(got.m[1:].to_numpy(), [10, 10, 12.135922, 15.383936], atol=1e-6)


@pytest.mark.parametrize("block,length", [(2, 300), (16, 5000), (8192, 500)])
def test_ewm_matches_pandas_on_long_histories(spark, block, length):
    rng = np.random.default_rng(length)
    x = rng.normal(20, 6, length)
    x[rng.random(length) < 0.3] = np.nan
    x[:3] = np.nan
    x[100:160] = np.nan
    rows = [(i, 7, i, None if np.isnan(v) else float(v)) for i, v in enumerate(x)]
    rows += [(10**6 + i, 8, i, float(i)) for i in range(7)]
    df = spark.createDataFrame(rows, "row_id bigint, player bigint, pos bigint, x double").repartition(4)
    got = ewm_scan(df, ["player"], "pos", {"m": F.col("x")}, span_alpha(10), block=block).toPandas()
    got = got[got.player == 7].sort_values("pos")
    exp = pd.Series(x).ewm(span=10, adjust=False).mean().to_numpy()
    assert all(_close(a, b) for a, b in zip(exp, got.m.to_numpy()))


def test_nested_series_positions(spark):
    pdf = _panel(9)
    pdf["opp"] = [None if i % 11 == 0 else "ABC"[i % 3] for i in range(len(pdf))]
    rows = [(*r, o) for r, o in zip(_spark_panel(spark, pdf).orderBy("row_id").collect(), pdf.sort_values("row_id").opp)]
    df = spark.createDataFrame(rows, SCHEMA + ", opp string")
    got = positions(df, [("p1", ["player"]), ("p2", ["player", "opp"])], "day", span=5).toPandas().set_index("row_id")
    exp = _sorted(pdf)
    exp["p1"] = exp.groupby("player").cumcount()
    keyed = exp[exp.opp.notna()].copy()
    keyed["p2"] = keyed.groupby(["player", "opp"]).cumcount()
    assert (got.loc[exp.row_id, "p1"].to_numpy() == exp.p1.to_numpy()).all()
    assert (got.loc[keyed.row_id, "p2"].to_numpy() == keyed.p2.to_numpy()).all()
    assert got.loc[exp[exp.opp.isna()].row_id, "p2"].isna().all()


def test_rows_without_key_get_nulls(spark):
    rows = [(1, None, None, 1.0), (2, 1, None, 2.0), (3, 1, None, 3.0)]
    df = spark.createDataFrame(rows, SCHEMA)
    placed = positions(df, [("pos", ["player"])], "day")
    out = blocked_window(placed, ["player"], "pos", 1, 0, lambda w: [("p", F.lag("x", 1).over(w))]).toPandas()
    out = out.set_index("row_id")
    assert pd.isna(out.loc[1, "pos"]) and pd.isna(out.loc[1, "p"])
    assert out.loc[3, "p"] == 2.0


def test_feature_plan_stays_in_the_jvm_and_never_windows_globally(spark, data_root):
    import io
    import os
    import re
    from contextlib import redirect_stdout

    from panelcast.plans.features import feature_table
    from panelcast.sources import extracts, tables

    root = os.path.join(data_root, "sf0.001")
    raw = extracts.ingest_game_logs(tables.game_logs(spark, root), tables.roster(spark, root))
    printed = io.StringIO()
    with redirect_stdout(printed):
        feature_table(raw).explain()
    plan = printed.getvalue()
    assert not re.search(r"Python|ArrowEval|MapInPandas|FlatMapGroupsInPandas", plan)
    windows = re.findall(r"Window \[.*?\], \[(.*?)\], \[", plan)
    assert windows and all(spec.strip() for spec in windows)
