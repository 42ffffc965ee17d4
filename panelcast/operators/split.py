"""Reproducible train/test splits by a seeded hash of the row key.

A row's hash is the lower-case hex md5 of ``'<seed>:<key>'``. Membership never
depends on partitioning, row order or dates.

* :func:`approx_hash_split` - one pass, no counting: a row is a test row when
  its first 8 hex digits fall below ``share * 2**32``.
* :func:`exact_hash_split` - exactly ``ceil(share * n)`` test rows, the ones
  with the smallest hashes. Rows are counted per hash prefix (a table of at
  most 16**4 rows); every bucket below the boundary bucket is test, every
  bucket above is train. The boundary bucket is counted by longer prefixes until
  it is small, and only its rows are ranked.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast.functions.columns import hash_fraction_hex

PREFIX_DIGITS = 4
HASH_DIGITS = 32
# The boundary bucket is narrowed until it has no more rows than this.
RANKED_ROWS = 100_000


def approx_hash_split(df: DataFrame, key: str = "row_id", seed: int = 42, test_share: float = 0.2) -> DataFrame:
    """Add ``is_test`` by hash threshold; the test share is close to ``test_share``."""
    threshold = int(test_share * 2**32)
    h = hash_fraction_hex(seed, key)
    head = F.conv(F.substring(h, 1, 8), 16, 10).cast("long")
    return df.withColumn("is_test", head < F.lit(threshold))


def test_count(n: int, test_share: float) -> int:
    """Number of test rows of an exact split of n rows: ceil(share * n)."""
    return int(math.ceil(round(test_share * n, 9)))


def exact_hash_split(df: DataFrame, key: str = "row_id", seed: int = 42, test_share: float = 0.2) -> DataFrame:
    """Add ``is_test``: true for the ceil(share * n) rows with the smallest hashes."""
    hashed = df.withColumn("_sp_hash", hash_fraction_hex(seed, key))
    prefix, before, n_test = "", 0, None
    while True:
        head = F.substring("_sp_hash", 1, len(prefix) + PREFIX_DIGITS)
        inside = hashed.where(F.col("_sp_hash").startswith(prefix)) if prefix else hashed
        counts = inside.groupBy(head.alias("_sp_head")).agg(F.count(F.lit(1)).alias("_sp_n"))
        # At most 16**PREFIX_DIGITS rows: one window over the whole bucket table is cheap.
        upto = Window.orderBy("_sp_head").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        cumulative = counts.select("_sp_head", "_sp_n", F.sum("_sp_n").over(upto).alias("_sp_cum"))
        if n_test is None:
            n_test = test_count(cumulative.agg(F.max("_sp_cum")).first()[0] or 0, test_share)
            if n_test == 0:
                return hashed.withColumn("is_test", F.lit(False)).drop("_sp_hash")
        boundary = cumulative.where(F.col("_sp_cum") >= n_test - before).orderBy("_sp_head").first()
        prefix, before = boundary["_sp_head"], before + boundary["_sp_cum"] - boundary["_sp_n"]
        if boundary["_sp_n"] <= RANKED_ROWS or len(prefix) >= HASH_DIGITS:
            break
    head = F.substring("_sp_hash", 1, len(prefix))
    clear = hashed.where(head != prefix).withColumn("is_test", head < prefix)
    edge_rank = Window.orderBy("_sp_hash", key)
    edge = hashed.where(head == prefix).withColumn("is_test", F.row_number().over(edge_rank) <= F.lit(n_test - before))
    return clear.unionByName(edge).drop("_sp_hash")
