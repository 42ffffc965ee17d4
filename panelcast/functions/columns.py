"""Column expressions shared by the feature, model and validation jobs.

Every function returns a ``Column`` built from built-in Spark functions, so it
runs inside whole-stage code generation and never leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# Upper-case English month abbreviations, the only month spelling the statistics source writes.
MONTH_ABBREVIATIONS = ("JAN", "FEB", "MAR", "APR", "MAY", "JUN", "JUL", "AUG", "SEP", "OCT", "NOV", "DEC")

# The two landed GAME_DATE layouts: 'APR 14, 2024' (day unpadded) and '2024-04-14'.
MONTH_DAY_YEAR_PATTERN = r"^(" + "|".join(MONTH_ABBREVIATIONS) + r") [1-9][0-9]?, [0-9]{4}$"
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_double(c: ColumnOrName) -> Column:
    """Cast to double, with NaN and +-infinity taken as null (missing means null)."""
    x = _col(c).cast("double")
    return F.when(~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))), x)


def null_non_finite(c: ColumnOrName) -> Column:
    """Replace NaN, +infinity and -infinity by null; every other value is kept."""
    x = _col(c)
    return F.when(~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))), x)


def try_parse_game_date(c: ColumnOrName) -> Column:
    """Parse GAME_DATE text to midnight of that day (timestamp without zone).

    Returns null for null text and for text in neither landed layout.
    """
    text = _col(c)
    mdy = F.when(text.rlike(MONTH_DAY_YEAR_PATTERN), F.try_to_date(text, "MMM d, yyyy"))
    iso = F.when(text.rlike(ISO_DATE_PATTERN), F.try_to_date(text, "yyyy-MM-dd"))
    return F.coalesce(mdy, iso).cast("timestamp_ntz")


def is_valid_game_date(c: ColumnOrName) -> Column:
    """True when GAME_DATE is non-null text in one of the two landed layouts."""
    return try_parse_game_date(c).isNotNull()


def parse_game_date(c: ColumnOrName) -> Column:
    """Parse GAME_DATE, failing the job on non-null text in neither landed layout."""
    text = _col(c)
    parsed = try_parse_game_date(text)
    return F.when(
        text.isNotNull() & parsed.isNull(),
        F.raise_error(F.concat(F.lit("unparseable GAME_DATE: '"), text, F.lit("'"))),
    ).otherwise(parsed)


def home_flag(matchup: ColumnOrName) -> Column:
    """1 when the matchup contains the lower-case letters 'vs', else 0; null stays null."""
    m = _col(matchup)
    return F.when(m.isNotNull(), m.contains("vs").cast("int"))


def _strip(c: Column) -> Column:
    # trim() only removes spaces; tabs and other white space must go too.
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def extract_opponent(matchup: ColumnOrName) -> Column:
    """Opponent abbreviation: text after the last 'vs.', else after the last '@', stripped.

    Without either marker the whole text is the opponent. Null stays null.
    """
    m = _col(matchup)
    after = F.when(m.contains("vs."), F.substring_index(m, "vs.", -1)).otherwise(
        F.substring_index(m, "@", -1)
    )
    return _strip(after)


def ratio_or_zero(points: ColumnOrName, minutes: ColumnOrName) -> Column:
    """Points per minute where positive points over zero minutes count as 0.

    0/0 and negative points over zero minutes are null; nulls and NaN give null.
    """
    p, m = as_double(points), as_double(minutes)
    return (
        F.when(p.isNull() | m.isNull(), F.lit(None).cast("double"))
        .when(m != 0, null_non_finite(F.try_divide(p, m)))
        .when(p > 0, F.lit(0.0))
    )


def ratio_or_null(numerator: ColumnOrName, minutes: ColumnOrName) -> Column:
    """numerator / minutes, null whenever minutes are 0 or either side is missing."""
    n, m = as_double(numerator), as_double(minutes)
    return F.when(m != 0, null_non_finite(F.try_divide(n, m)))


def hash_fraction_hex(seed: int | str, key: ColumnOrName) -> Column:
    """Lower-case hex md5 of '<seed>:<key>' - the split hash of a row."""
    return F.md5(F.concat(F.lit(f"{seed}:"), _col(key).cast("string")))
