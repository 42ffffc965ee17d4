"""Column rules: dates, matchups, ratios and non-finite values."""

from __future__ import annotations

import pytest

from panelcast.functions import columns as C


def _one(spark, expr, rows, schema):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr.alias("v")).collect()]


def test_home_flag_and_opponent(spark):
    cases = [
        ("AAA vs. BBB", 1, "BBB"),
        ("AAA @ BBB", 0, "BBB"),
        ("AAA @ BBB\t", 0, "BBB"),
        ("AAA vs BBB", 1, "AAA vs BBB"),
        ("AAA VS. BBB", 0, "AAA VS. BBB"),
        ("Mavs @ BBB", 1, "BBB"),
        (None, None, None),
    ]
    df = spark.createDataFrame([(m,) for m, _, _ in cases], "m string")
    got = df.select(C.home_flag("m").alias("h"), C.extract_opponent("m").alias("o")).collect()
    assert [(r.h, r.o) for r in got] == [(h, o) for _, h, o in cases]


def test_parse_game_date_accepts_both_layouts(spark):
    rows = [("APR 14, 2024",), ("2024-04-14",), ("OCT 3, 2023",), (None,)]
    got = _one(spark, C.parse_game_date("s"), rows, "s string")
    assert got[0] == got[1]
    assert str(got[0]) == "2024-04-14 00:00:00"
    assert str(got[2]) == "2023-10-03 00:00:00"
    assert got[3] is None


@pytest.mark.parametrize("bad", ["Apr 14, 2024", "APR 04, 2024", "FEB 30, 2024", "14/04/2024", "2024-4-14", "garbage"])
def test_parse_game_date_fails_on_other_text(spark, bad):
    df = spark.createDataFrame([(bad,)], "s string")
    with pytest.raises(Exception, match="unparseable GAME_DATE"):
        df.select(C.parse_game_date("s")).collect()


def test_ratio_rules(spark):
    rows = [(10.0, 20.0), (0.0, 5.0), (0.0, 0.0), (0.0, -2.0), (None, 3.0), (float("nan"), 3.0), (4.0, -8.0)]
    df = spark.createDataFrame(rows, "m double, p double")
    got = df.select(C.ratio_or_zero("p", "m").alias("z"), C.ratio_or_null("p", "m").alias("n")).collect()
    assert [r.z for r in got] == [2.0, 0.0, None, None, None, None, -2.0]
    assert [r.n for r in got] == [2.0, None, None, None, None, None, -2.0]


def test_null_non_finite(spark):
    rows = [(1.5,), (float("nan"),), (float("inf"),), (float("-inf"),), (None,)]
    got = _one(spark, C.null_non_finite("x"), rows, "x double")
    assert got == [1.5, None, None, None, None]


def test_split_hash_is_md5_of_seed_and_key(spark):
    import hashlib

    got = _one(spark, C.hash_fraction_hex(42, "k"), [(17,)], "k bigint")
    assert got == [hashlib.md5(b"42:17").hexdigest()]
