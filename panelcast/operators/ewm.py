"""Recursive exponentially weighted mean over histories of any length.

The mean follows the non-adjusted recursion with missing values kept in place:
the first non-null value x sets m = x; a null leaves m unchanged; a value x
arriving g rows after the previous non-null one sets
``m = (d*m + alpha*x) / (d + alpha)`` with ``d = (1 - alpha) ** g``.

Each step is linear in m. So blocks of a history are computed side by side, as
if each were the first. Beside its mean, every row gets the factor by which a
change of the block's first mean reaches it. What the earlier blocks change
about the first mean is then worked out block by block, from one small row each,
and added with that factor. No task holds more than one block's rows of a series
at a time, however long one player's history is.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from panelcast.operators.history import DEFAULT_BLOCK
from panelcast.session import cut_lineage


def linear_recurrence(factor: np.ndarray, term: np.ndarray) -> np.ndarray:
    """Every m of ``m[i] = factor[i] * m[i-1] + term[i]``; a factor of 0 starts anew.

    Steps are joined in pairs, then fours, and so on.
    """
    product, value, step = factor.copy(), term.copy(), 1
    while step < len(value) and product[step:].any():
        value[step:] += product[step:] * value[:-step]
        product[step:] *= product[:-step]
        step *= 2
    return value


class _Series:
    """Means of one series within blocks, batch after batch."""

    def __init__(self, alpha: float) -> None:
        self.alpha = alpha
        self.block, self.position, self.mean, self.reach = None, 0, np.nan, np.nan

    def add(self, blocks: np.ndarray, positions: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(mean, reach) of each row; ``reach`` is the share of a change of the block's first mean that is left."""
        # A block that began in the last batch goes on as if its mean so far were one more value.
        goes_on = int(self.block == blocks[0] and not np.isnan(self.mean))
        if goes_on:
            blocks, positions = np.append(blocks[0], blocks), np.append(self.position, positions)
            values = np.append(self.mean, values)
        seen = ~np.isnan(values)
        known = np.flatnonzero(seen)
        if not len(known):
            self.block, self.mean = blocks[-1], np.nan
            return values, values
        first = np.append(True, blocks[known[1:]] != blocks[known[:-1]])
        gap = np.where(first, 1, np.diff(positions[known], prepend=0))
        decay = (1 - self.alpha) ** gap.astype(float)
        factor = np.where(first, 0.0, decay / (decay + self.alpha))
        begun = first.astype(float)
        if goes_on:
            begun[0] = self.reach
        means = linear_recurrence(factor, np.where(first, values[known], self.alpha * values[known] / (decay + self.alpha)))
        reaches = linear_recurrence(factor, begun)
        last = np.maximum(np.cumsum(seen) - 1, 0)
        own = (blocks[known[last]] == blocks) & (known[last] <= np.arange(len(blocks)))
        mean, reach = np.where(own, means[last], np.nan), np.where(own, reaches[last], np.nan)
        self.block, self.position, self.mean, self.reach = blocks[-1], positions[known[-1]], mean[-1], reach[-1]
        return mean[goes_on:], reach[goes_on:]


def _local_means(rows: DataFrame, keys: list[str], names: list[str], alpha: float) -> DataFrame:
    """Means and reaches within each block; takes and returns keys, block, position and values."""

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        series = {n: _Series(alpha) for n in names}
        for batch in batches:
            if len(batch):
                blocks, positions = batch["_group"].to_numpy(), batch["_pos"].to_numpy()
                for n in names:
                    values = batch[n].to_numpy(dtype="float64")
                    batch[f"{n}_mean"], batch[f"{n}_reach"] = series[n].add(blocks, positions, values)
                yield batch

    added = ", ".join(f"{n}_mean double, {n}_reach double" for n in names)
    # The hash tells neighbouring blocks apart whatever the types of the keys.
    grouped = rows.withColumn("_group", F.xxhash64(*keys, "_block"))
    arranged = grouped.repartition(*keys, "_block").sortWithinPartitions(*keys, "_block", "_pos")
    found = arranged.mapInPandas(scan, f"{', '.join(f'{f.name} {f.dataType.simpleString()}' for f in grouped.schema)}, {added}")
    # Python has one kind of missing number.
    whole = [F.when(~F.isnan(c), F.col(c)).alias(c) for n in names for c in (n, f"{n}_mean", f"{n}_reach")]
    return found.select(*keys, "_block", "_pos", *whole)


def _corrections(local: DataFrame, keys: list[str], names: list[str], alpha: float) -> DataFrame:
    """What earlier blocks mean for each block: by how much they change its first mean, and their last mean."""

    def ends(n: str) -> list[Column]:
        mean, seen = F.col(f"{n}_mean"), F.when(F.col(n).isNotNull(), F.col("_pos"))
        return [
            F.min_by(mean, seen).alias(f"{n}_first"),
            F.min(seen).alias(f"{n}_from"),
            F.max_by(mean, seen).alias(f"{n}_last"),
            F.max_by(F.col(f"{n}_reach"), seen).alias(f"{n}_left"),
            F.max(seen).alias(f"{n}_to"),
        ]

    totals = local.groupBy(*keys, "_block").agg(*[c for n in names for c in ends(n)])
    totals = totals.withColumn("_group", F.xxhash64(*keys))

    def follow(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        group, state = None, {}
        for batch in batches:
            changes = {n: np.zeros(len(batch)) for n in names}
            before = {n: np.full(len(batch), np.nan) for n in names}
            columns = {n: batch[[f"{n}_{c}" for c in ("first", "from", "last", "left", "to")]].to_numpy(float) for n in names}
            for i, own in enumerate(batch["_group"].to_numpy()):
                if own != group:
                    group, state = own, {}
                for n in names:
                    first, start, last, left, end = columns[n][i]
                    mean, position = state.get(n, (np.nan, 0))
                    before[n][i] = mean
                    if np.isnan(first):
                        continue
                    if n in state:
                        decay = (1 - alpha) ** (start - position)
                        changes[n][i] = decay * (mean - first) / (decay + alpha)
                    state[n] = (last + left * changes[n][i], end)
            found = {f"{n}_{name}": c[n] for n in names for name, c in (("change", changes), ("before", before))}
            yield batch[[*keys, "_block"]].assign(**found)

    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in local.select(*keys, "_block").schema)
    arranged = totals.repartition(*keys).sortWithinPartitions(*keys, "_block")
    return arranged.mapInPandas(follow, f"{kinds}, {', '.join(f'{n}_change double, {n}_before double' for n in names)}")


def ewm_scan(
    df: DataFrame,
    keys: Sequence[str],
    pos: str,
    series: Mapping[str, Column],
    alpha: float,
    block: int = DEFAULT_BLOCK,
) -> DataFrame:
    """Add one weighted-mean column per entry of ``series`` (output name -> value).

    ``pos`` is the dense 0-based history position within ``keys`` (see
    :func:`panelcast.operators.history.positions`). The mean includes the
    current row and is null before a series' first non-null value. Rows with a
    null position get nulls. The input is read more than once, so pass a
    materialised frame (see :func:`panelcast.session.cut_lineage`). Only keys,
    positions and values go through Python.
    """
    keys, names = list(keys), [f"_e{i}" for i in range(len(series))]
    values = [value.cast("double").alias(n) for n, value in zip(names, series.values(), strict=True)]
    rows = df.where(F.col(pos).isNotNull()).select(
        *keys, F.floor(F.col(pos) / block).alias("_block"), F.col(pos).cast("long").alias("_pos"), *values
    )
    local = cut_lineage(_local_means(rows, keys, names, alpha))
    means = [F.col(f"{n}_mean") for n in names]
    # Positions are dense from 0, so only a position beyond the first block has earlier blocks.
    if (df.agg(F.max(pos)).first()[0] or 0) >= block:
        changes = _corrections(local, keys, names, alpha)
        local = local.join(changes, [*keys, "_block"])
        # Rows before a block's first value keep the mean of the blocks before.
        means = [
            F.coalesce(F.col(f"{n}_mean") + F.col(f"{n}_reach") * F.col(f"{n}_change"), F.nanvl(f"{n}_before", F.lit(None)))
            for n in names
        ]
    found = local.select(*keys, F.col("_pos").alias(pos), *[m.alias(n) for m, n in zip(means, series, strict=True)])
    return df.join(found, [*keys, pos], "left").select(*df.columns, *series)


def ewm_of_short_histories(rows: DataFrame, key: str, order: Sequence[Column], series: Sequence[str], alpha: float) -> DataFrame:
    """Add ``<name>Now`` and ``<name>Before`` for each of ``series``: its mean up to and including the row, and before it.

    A single task follows the whole history of each ``key``, one batch of rows at a
    time. ``rows`` must be partitioned by ``key`` already.
    """

    def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        states, last, at = [_Series(alpha) for _ in series], [np.nan] * len(series), 0
        group = None
        for batch in batches:
            if not batch.num_rows:
                continue
            groups = batch.column("_group").to_numpy()
            begins = groups != np.append(groups[0] if groups[0] == group else ~groups[0], groups[:-1])
            places = np.arange(at, at + len(groups))
            at, group, added = at + len(groups), groups[-1], []
            for i, name in enumerate(series):
                values = batch.column(name).to_numpy(zero_copy_only=False).astype(float)
                mean, _ = states[i].add(groups, places, values)
                before = np.where(begins, np.nan, np.append(last[i], mean[:-1]))
                last[i] = mean[-1]
                added += [pa.array(x, mask=np.isnan(x)) for x in (mean, before)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *added], names=names)

    grouped = rows.withColumn("_group", F.xxhash64(key)).sortWithinPartitions(key, *order)
    schema = StructType([*grouped.schema.fields])
    for name in series:
        schema = schema.add(f"{name}Now", "double").add(f"{name}Before", "double")
    names = schema.names
    return grouped.mapInArrow(follow, schema).drop("_group")


def span_alpha(span: float) -> float:
    """Smoothing factor of a span: 2 / (span + 1)."""
    return 2.0 / (span + 1.0)
