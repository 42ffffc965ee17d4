"""Connected components of a link table, by alternating star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.llm.common import stored


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("high", "low"))).first())


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """One row per linked node: (node, root), root being the smallest node of its component.

    Each round links all larger neighbours of a node to its smallest one, then
    all smaller ones; the links of a component shrink to a star in a number of
    rounds that grows with the logarithm of its size. Minima are aggregated
    before they are joined, so a node with very many links is no single task.
    Roots themselves and unlinked nodes have no row.
    """
    links = stored(
        links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).where("high != low").distinct(),
        "links",
    )
    state = _state(links)
    while True:
        both = links.unionByName(links.select(F.col("low").alias("high"), F.col("high").alias("low")))
        least = both.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("low"))
        least = stored(least.select("node", F.least("node", "low").alias("root")), "link_minima")
        large = links.join(least, links["low"] == least["node"]).select("high", F.col("root").alias("low"))
        large = stored(large.distinct(), "large_star")

        least = stored(large.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("root")), "link_minima")
        moved = large.join(least, large["high"] == least["node"]).where("low != root")
        small = moved.select(F.col("low").alias("high"), F.col("root").alias("low"))
        small = small.unionByName(least.select(F.col("node").alias("high"), F.col("root").alias("low")))
        links = stored(small.distinct(), "small_star")

        before, state = state, _state(links)
        if state == before:
            return links.select(F.col("high").alias("node"), F.col("low").alias("root"))
