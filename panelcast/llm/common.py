"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.session import work_dir


def stored(df: DataFrame, name: str, *partition_by: str) -> DataFrame:
    """Write ``df`` to a new table in the shared checkpoint folder and return it read back.

    The table replaces the plan behind it, so that a lost executor costs a
    re-read and every reader sees the same rows. A filter on ``partition_by``
    reads only its own part.
    """
    path = work_dir(df.sparkSession, name)
    df.write.partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def held_out(doc_id: Column, parts: int = 4) -> Column:
    """Whether a document is kept out of training: crc32 of its id as text leaves 2 modulo ``parts``."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % parts == 2, F.lit(False))


def hash_sample(df: DataFrame, max_rows: int, *keys: str) -> DataFrame:
    """About ``max_rows`` rows of ``df`` (all, if fewer), chosen by a hash of ``keys``.

    The choice depends on the rows alone, not on their order or partitioning.
    """
    total = df.count()
    if total <= max_rows:
        return df
    cut = int(max_rows / total * (1 << 30))
    return df.where(F.pmod(F.xxhash64(*keys), F.lit(1 << 30)) < cut)


def frame_of(rows: Sequence[tuple], columns: Sequence[str], *whole: str) -> pd.DataFrame:
    """A frame whose ``whole`` columns hold exact whole numbers or nulls, which pandas would turn into fractions."""
    values = dict(zip(columns, zip(*rows, strict=True), strict=True)) if rows else dict.fromkeys(columns, ())
    # Arrow doesn't take an empty column whose kind pandas had to guess.
    other = None if rows else object
    return pd.DataFrame({c: pd.Series(v, dtype="Int64" if c in whole else other) for c, v in values.items()})
