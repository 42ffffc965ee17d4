"""Skew-safe history operators over per-player event series.

Every rolling, lagged and cumulative feature is defined on a player's *history
order*: game date ascending, missing dates last, then ``row_id``. Windows count
rows, never days.

A plain ``Window.partitionBy(player)`` would put all rows of one player in a
single task. One player may hold a large share of all rows, so no operator here
partitions by the player alone:

* :func:`positions` numbers each player's rows 0, 1, 2, ... in history order.
  Rows are ranked inside (player, date, row_id range) buckets of at most 4096
  rows; bucket offsets come from running sums over per-date and per-bucket
  counts.
* :func:`blocked_window` evaluates fixed-size frames (last n rows, previous row,
  next row) per (player, block of positions). Each block also receives copies
  of the few neighbouring rows its frames reach into, its halo.
* :func:`running_sums` gives inclusive prefix sums per block plus a carry from
  the totals of earlier blocks.

Every window group is therefore bounded by a constant (the block size or the
bucket span), not by the size of the busiest player.

Most histories are short, and a plain window over :func:`history_order` serves them
with a single shuffle. :func:`long_histories` tells which ones need the operators above.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

# Rows per block of a player's history. Bounds the rows of one window group and
# makes the carry tables about this many times smaller than the data.
DEFAULT_BLOCK = 8192

# Consecutive tie-column values that share one ranking bucket: as the tie column
# is unique, no ranking group ever holds more rows than this.
TIE_SPAN = 4096

# A history with more rows than this is not handled by a single task.
WHOLE_HISTORY = 1 << 18

# Sort key that puts rows without a date after every dated row.
_LAST_DATE = "9999-12-31 23:59:59.999999"


def _all_not_null(cols: Sequence[str]) -> Column:
    return reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols])


def _non_null_key(df: DataFrame, name: str) -> Column:
    """The key with nulls replaced by a typed default; pair it with an is-null flag."""
    dtype = dict(df.dtypes)[name]
    default = F.lit("") if dtype == "string" else F.lit(0).cast(dtype)
    return F.coalesce(F.col(name), default)


def history_order(keys: Sequence[str], date_col: str, tie_col: str = "row_id") -> WindowSpec:
    """Window over whole histories: dates ascending, missing ones last, then ``tie_col``."""
    return Window.partitionBy(*keys).orderBy(F.col(date_col).asc_nulls_last(), F.col(tie_col))


def long_histories(df: DataFrame, key: str, most: int = WHOLE_HISTORY) -> Column | None:
    """Condition for the rows of keys with more than ``most`` rows; None if there are none.

    The driver gets such keys only, at most one for every ``most`` rows.
    """
    found = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > most).select(key).collect()
    if not found:
        return None
    known = F.coalesce(F.col(key).isin([r[0] for r in found if r[0] is not None]), F.lit(False))
    return known | F.col(key).isNull() if any(r[0] is None for r in found) else known


def positions(
    df: DataFrame,
    series: Sequence[tuple[str, Sequence[str]]],
    date_col: str,
    tie_col: str = "row_id",
    span: int = TIE_SPAN,
) -> DataFrame:
    """Add one position column per series: the 0-based place of each row in its
    series' history order (date ascending, missing dates last, then ``tie_col``).

    ``series`` lists (output column, key columns) pairs. The first series is
    the coarsest; every later key list must contain the first one (for example
    the player, then the player and opponent). Rows with a null key get a null
    position. ``tie_col`` must be a unique integer within a series.

    Plan: rows are ranked inside buckets (first keys, date, tie_col div span).
    The tie column is unique, so no bucket holds more than ``span`` rows, and
    since the order inside a date follows the tie column, bucket order is
    history order. A bucket's offset is the rows of the series on earlier dates
    (a running sum over one row per series and date) plus the rows in earlier
    buckets of the same date. Finer series rank inside sub-buckets of the same
    buckets, which the same hash exchange already clusters; their offsets are
    packed into one small map per coarse bucket, keyed by the extra key
    values, so a single join attaches every offset without reshuffling rows.
    """
    all_keys = list(dict.fromkeys(k for _, keys in series for k in keys))
    key_cols = {k: [f"_h_n_{k}", f"_h_k_{k}"] for k in all_keys}
    base = df.select(
        "*",
        F.col(date_col).isNull().alias("_h_null"),
        F.coalesce(F.col(date_col).cast("timestamp_ntz"), F.lit(_LAST_DATE).cast("timestamp_ntz")).alias("_h_day"),
        F.floor(F.col(tie_col) / F.lit(span)).cast("long").alias("_h_span"),
        *[F.col(k).isNull().alias(f"_h_n_{k}") for k in all_keys],
        *[_non_null_key(df, k).alias(f"_h_k_{k}") for k in all_keys],
    )
    first_keys = list(series[0][1])
    day = ["_h_null", "_h_day"]

    def offsets_of(keyed: list[str], name: str) -> DataFrame:
        """Per (keys, day, span): rows of the series before that bucket."""
        counts = base.groupBy(*keyed, *day, "_h_span").agg(F.count(F.lit(1)).alias("_h_n"))
        daily = counts.groupBy(*keyed, *day).agg(F.sum("_h_n").alias("_h_d"))
        earlier_days = Window.partitionBy(*keyed).orderBy(*day).rowsBetween(Window.unboundedPreceding, -1)
        day_start = daily.select(*keyed, *day, F.coalesce(F.sum("_h_d").over(earlier_days), F.lit(0)).alias("_h_ds"))
        earlier_spans = Window.partitionBy(*keyed, *day).orderBy("_h_span").rowsBetween(Window.unboundedPreceding, -1)
        span_start = counts.select(
            *keyed, *day, "_h_span", F.coalesce(F.sum("_h_n").over(earlier_spans), F.lit(0)).alias("_h_ss")
        )
        return span_start.join(day_start, [*keyed, *day], "inner").select(
            *keyed, *day, "_h_span", (F.col("_h_ds") + F.col("_h_ss")).alias(name)
        )

    coarse_keys = [c for k in first_keys for c in key_cols[k]]
    coarse = coarse_keys + day + ["_h_span"]
    offsets = offsets_of(coarse_keys, "_h_start0")
    ranks = [F.row_number().over(Window.partitionBy(*coarse).orderBy(F.col(tie_col).asc())) - 1]
    starts = [F.col("_h_start0")]
    for i, (_, keys) in enumerate(series[1:], start=1):
        if not set(first_keys) <= set(keys):
            raise ValueError("every series must contain the first series' keys")
        extra = [c for k in keys if k not in first_keys for c in key_cols[k]]
        fine = offsets_of(coarse_keys + extra, "_h_s")
        packed = fine.groupBy(*coarse).agg(
            F.map_from_entries(F.collect_list(F.struct(F.struct(*extra).alias("k"), F.col("_h_s").alias("v")))).alias(
                f"_h_map{i}"
            )
        )
        offsets = offsets.join(packed, coarse, "inner")
        ranks.append(F.row_number().over(Window.partitionBy(*coarse, *extra).orderBy(F.col(tie_col).asc())) - 1)
        starts.append(F.element_at(F.col(f"_h_map{i}"), F.struct(*extra)))

    ranked = base.select("*", *[rank.alias(f"_h_rank{i}") for i, rank in enumerate(ranks)])
    placed = [
        F.when(_all_not_null(keys), (starts[i] + F.col(f"_h_rank{i}")).cast("long")).alias(name)
        for i, (name, keys) in enumerate(series)
    ]
    return ranked.join(offsets, coarse, "inner").select(*df.columns, *placed)


def blocked_window(
    df: DataFrame,
    keys: Sequence[str],
    pos: str,
    back: int,
    ahead: int,
    build: Callable[[WindowSpec], Sequence[tuple[str, Column]]],
    block: int = DEFAULT_BLOCK,
    tie_col: str = "row_id",
) -> DataFrame:
    """Evaluate row-frame window columns per (series, block of positions).

    ``build(w)`` returns (name, column) pairs defined over
    ``w = partitionBy(keys, block).orderBy(pos)``; frames may reach at most
    ``back`` rows before and ``ahead`` rows after the current row. Rows whose
    position is null get nulls; they are grouped by ranges of ``tie_col``, whose
    values are unique, so that they never form a large group.
    """
    if back >= block or ahead >= block:
        raise ValueError("window reach must be smaller than the block size")
    keys = list(keys)
    has_pos = F.col(pos).isNotNull()
    blk = F.when(
        has_pos, F.floor(F.col(pos) / F.lit(block)).cast("long")
    ).otherwise(-1 - F.abs(F.floor(F.col(tie_col) / F.lit(block))).cast("long"))
    off = F.col(pos) - blk * F.lit(block)
    targets = [F.struct(blk.alias("_w_blk"), F.lit(False).alias("_w_halo"))]
    if back > 0:
        targets.append(
            F.when(has_pos & (off >= block - back), F.struct((blk + 1).alias("_w_blk"), F.lit(True).alias("_w_halo")))
        )
    if ahead > 0:
        targets.append(
            F.when(
                has_pos & (off < ahead) & (blk > 0),
                F.struct((blk - 1).alias("_w_blk"), F.lit(True).alias("_w_halo")),
            )
        )
    exploded = df.select("*", F.inline(F.filter(F.array(*targets), lambda s: s.isNotNull())))
    w = Window.partitionBy(*keys, "_w_blk").orderBy(F.col(pos).asc())
    pairs = list(build(w))
    return (
        exploded.select("*", *[F.when(has_pos, c).alias(n) for n, c in pairs])
        .where(~F.col("_w_halo"))
        .drop("_w_blk", "_w_halo")
    )


def full_mean(value: Column, w: WindowSpec, start: int, end: int) -> Column:
    """Mean over the frame rows [start, end], null unless the frame holds
    ``end - start + 1`` rows and every value is non-null."""
    f = w.rowsBetween(start, end)
    n = end - start + 1
    return F.when(F.count(value).over(f) == n, F.avg(value).over(f))


def full_stddev(value: Column, w: WindowSpec, start: int, end: int) -> Column:
    """Sample standard deviation over the frame rows [start, end], null unless the
    frame is full and every value is non-null."""
    f = w.rowsBetween(start, end)
    n = end - start + 1
    return F.when(F.count(value).over(f) == n, F.stddev_samp(value).over(f))


def running_sums(
    df: DataFrame,
    keys: Sequence[str],
    pos: str,
    sums: Sequence[tuple[str, Column]],
    block: int = DEFAULT_BLOCK,
) -> DataFrame:
    """Add inclusive running sums of expressions along ``pos`` within ``keys``.

    Null values add nothing; the sum before any value is 0. Each block sums
    locally and receives the total of all earlier blocks through a small
    carry table (one row per series and block).
    """
    keys = list(keys)
    staged = df.withColumn("_s_blk", F.floor(F.col(pos) / F.lit(block)).cast("long"))
    for name, expr in sums:
        staged = staged.withColumn(f"_s_x_{name}", F.coalesce(expr.cast("double"), F.lit(0.0)))
    w = Window.partitionBy(*keys, "_s_blk").orderBy(F.col(pos).asc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    local = staged.select(
        "*", *[F.sum(f"_s_x_{n}").over(w).alias(f"_s_l_{n}") for n, _ in sums]
    )
    totals = staged.where(F.col(pos).isNotNull()).groupBy(*keys, "_s_blk").agg(
        *[F.sum(f"_s_x_{n}").alias(f"_s_t_{n}") for n, _ in sums]
    )
    earlier = Window.partitionBy(*keys).orderBy("_s_blk").rowsBetween(Window.unboundedPreceding, -1)
    carry = totals.select(
        *keys,
        "_s_blk",
        *[F.coalesce(F.sum(f"_s_t_{n}").over(earlier), F.lit(0.0)).alias(f"_s_c_{n}") for n, _ in sums],
    )
    joined = local.join(carry, keys + ["_s_blk"], "left")
    for name, _ in sums:
        joined = joined.withColumn(
            name,
            F.when(F.col(pos).isNotNull(), F.col(f"_s_l_{name}") + F.coalesce(F.col(f"_s_c_{name}"), F.lit(0.0))),
        )
    drop = ["_s_blk"] + [f"_s_{k}_{n}" for n, _ in sums for k in ("x", "l", "c")]
    return joined.drop(*drop)
