"""Each job with reference SQL returns the same rows as DuckDB running that SQL."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd
import pytest

from panelcast import catalog
from panelcast.sql import statements

TABLES = ("game_logs", "roster", "fetch_log", "landed_csv")


def normalise(df: pd.DataFrame) -> list[tuple]:
    def cell(v):
        if v is None:
            return None
        if isinstance(v, float):
            return None if math.isnan(v) else round(v, 6)
        if isinstance(v, (list, tuple)) or (hasattr(v, "ndim") and getattr(v, "ndim", 0) == 1):
            return tuple(cell(x) for x in v)
        if isinstance(v, pd.Timestamp) or hasattr(v, "isoformat"):
            return pd.Timestamp(v).isoformat()
        try:
            if pd.isna(v):
                return None
        except (TypeError, ValueError):
            pass
        return v.item() if hasattr(v, "item") else v

    rows = [tuple(cell(v) for v in row) for row in df.itertuples(index=False, name=None)]
    return sorted(rows, key=repr)


def reference_rows(root: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con.execute(sql).fetchdf()


@pytest.mark.parametrize("name", sorted(statements()))
def test_job_matches_reference_sql(spark, data_root, name):
    root = os.path.join(data_root, "sf0.001")
    expected = reference_rows(root, statements()[name])
    got = getattr(catalog, name)(spark, root)
    # DuckDB names are case-insensitive and it renames a clash such as
    # GAME_DATE / game_date to game_date_1; compare names the same way.
    assert [c.lower() for c in got.columns] == [c.lower().removesuffix("_1") for c in expected.columns]
    actual = got.toPandas()
    assert len(actual) == len(expected)
    assert normalise(actual) == normalise(expected)
