"""Parse landed raw-log CSV lines into typed rows, quarantining lines that do not fit.

Each landed file arrives as one row per line (``line_id, path, line_no,
line``). Line 1 of a file is its header. A data line is accepted when it has
exactly the 29 header fields and every field converts to its column's type;
blank lines and repeated headers are skipped; everything else is quarantined
with a reason. Parsing is per line with built-in string functions, so it runs
in parallel over any number of files and lines, in batch or as a stream.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType

from panelcast import schemas

HEADER = ",".join(name for name, _ in schemas.RAW_CSV_FIELDS)

# A quoted field: double quotes around any text in which quotes are doubled. Nothing
# backtracks, so that a field's length doesn't deepen the matcher's stack.
_QUOTED_FIELD = r'"[^"]*+(?:""[^"]*+)*+"'
_DECIMAL = r"^-?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)$|^NaN$"

# Tokenizer settings: comma-separated, double-quoted, quotes doubled inside, no trimming.
_TOKENIZER = {
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "mode": "PERMISSIVE",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    # The tokenizer sets a buffer aside for every column that may come.
    "maxColumns": "64",
}

ACCEPTED_COLUMNS = ["line_id", "path"] + [name for name, _ in schemas.RAW_CSV_FIELDS]
QUARANTINE_COLUMNS = ["line_id", "path", "line_no", "line", "reason"]


def _typed(text: Column, dtype) -> tuple[Column, Column]:
    """(value, ok) of one field text converted to ``dtype``; null text is ok."""
    if isinstance(dtype, StringType):
        return text, F.lit(True)
    if isinstance(dtype, DoubleType):
        ok = text.isNull() | text.rlike(_DECIMAL)
        return F.when(ok, text.try_cast("double")), ok
    value = text.try_cast("bigint" if isinstance(dtype, LongType) else "int")
    ok = text.isNull() | value.isNotNull()
    return value, ok


def classify_lines(lines: DataFrame) -> DataFrame:
    """Every non-skipped line with its 29 typed fields and a quarantine ``reason``
    (null for accepted lines). Blank lines and header copies are dropped.

    Fields are counted on the line with its quoted fields removed; a quote left
    over means an unterminated or stray quote. Values come from Spark's CSV
    tokenizer; empty fields are null.
    """
    line = F.col("line")
    keep = lines.where(
        (F.col("line_no") != 1)
        & line.isNotNull()
        & (F.regexp_replace(line, r"\s", "") != "")
        & (line != F.lit(HEADER))
    )
    names = [name for name, _ in schemas.RAW_CSV_FIELDS]
    ddl = ", ".join(f"`_t{i}` STRING" for i in range(len(names)))
    bare = F.regexp_replace(line, _QUOTED_FIELD, "")
    count = F.length(bare) - F.length(F.replace(bare, F.lit(","), F.lit(""))) + 1
    tokenised = F.when((count == len(names)) & ~bare.contains('"'), F.from_csv(line, ddl, _TOKENIZER))
    tokens = keep.select(
        "line_id",
        "path",
        "line_no",
        "line",
        count.alias("_n"),
        bare.contains('"').alias("_stray_quote"),
        # A generator's result is computed once, where the optimizer would copy a plain column into each of its uses.
        F.explode(F.array(tokenised)).alias("_tok"),
    )
    texts = tokens.select(
        "line_id",
        "path",
        "line_no",
        "line",
        "_n",
        "_stray_quote",
        *[F.when(F.col(f"_tok._t{i}") != "", F.col(f"_tok._t{i}")).alias(f"_t{i}") for i in range(len(names))],
    )
    typed_cols = []
    reasons = []
    for i, (name, dtype) in enumerate(schemas.RAW_CSV_FIELDS):
        value, ok = _typed(F.col(f"_t{i}"), dtype)
        typed_cols.append(value.alias(name))
        reasons.append(F.when(~ok, F.lit(f"bad_{name}")))
    reason = (
        F.when(F.col("_stray_quote"), F.lit("unbalanced_quote"))
        .when(F.col("_n") != len(names), F.concat(F.lit("field_count_"), F.col("_n").cast("string")))
        .otherwise(F.coalesce(*reasons))
    )
    return texts.select("line_id", "path", "line_no", "line", *typed_cols, reason.alias("reason"))


def accepted_rows(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("reason").isNull()).select(*ACCEPTED_COLUMNS)


def quarantined_lines(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS)


def parse_landed_csv(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted typed rows, quarantined lines with a reason)."""
    classified = classify_lines(lines)
    return accepted_rows(classified), quarantined_lines(classified)


def season_of_path(path: Column) -> Column:
    """The text between 'season=' and the next '/' of a landed file path."""
    return F.regexp_extract(path, r"season=([^/]*)", 1)



# The second field of a line, with or without quotes around it.
_SECOND_FIELD = r'^(?:"[^"]*+(?:""[^"]*+)*+"|[^,"]*+),(?:"([^",]*+)"|([^,"]*+))(?:,|$)'


def player_of_line(line: Column) -> Column:
    """The player a line is about, from its second field; null if that isn't a whole number."""
    quoted, plain = (F.regexp_extract(line, _SECOND_FIELD, i) for i in (1, 2))
    return F.concat(quoted, plain).try_cast("bigint")
