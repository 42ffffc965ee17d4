"""Removal of lines that many documents share."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from xxhash import xxh3_128_digest

from panelcast.llm.common import stored

MIN_DOCUMENTS = 10
_SPACE = b"\t\n\x0b\x0c\r "
_LINES = T.ArrayType(
    T.StructType().add("key", T.BinaryType()).add("at", T.IntegerType()).add("first", T.BooleanType())
)


@F.pandas_udf(_LINES)
def _line_keys(texts: pd.Series) -> pd.Series:
    """Hash, position and first occurrence in the text of every line that isn't blank."""
    rows = []
    for text in texts:
        seen: set[bytes] = set()
        row = []
        for at, line in enumerate((text or "").encode("utf-8", "surrogatepass").split(b"\n")):
            if line := line.strip(_SPACE):
                key = xxh3_128_digest(line.lower())
                row.append({"key": key, "at": at, "first": key not in seen})
                seen.add(key)
        rows.append(row)
    return pd.Series(rows)


@F.pandas_udf(T.StringType())
def _without(texts: pd.Series, dropped: pd.Series) -> pd.Series:
    """The lines of each text but those at the given positions."""
    kept = []
    for text, at in zip(texts, dropped, strict=True):
        gone = set() if at is None else set(at)
        kept.append(None if text is None else "\n".join(x for i, x in enumerate(text.split("\n")) if i not in gone))
    return pd.Series(kept, dtype=object)


def split_off_common_lines(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", min_documents: int = MIN_DOCUMENTS
) -> DataFrame:
    """One row per document: doc (its columns as they were), kept (its other lines), n_lines, n_dropped.

    Lines are equal if they agree without white space at their ends and with
    A-Z in lower case. A line that at least ``min_documents`` rows of ``docs``
    hold goes everywhere, whoever holds it; blank lines stay. Null texts have
    one empty line and stay null.

    Only hashes and positions are counted and joined; texts travel once, to
    meet the positions that they lose.
    """
    # Rows that repeat a document get the same key, and so lose the same lines.
    keys = [F.xxhash64(F.lit(seed), F.col(doc_id), F.col(text)).alias(f"_k{seed}") for seed in (1, 2)]
    source = docs.select(F.struct("*").alias("_doc"), F.col(text).alias("_text"), *keys)
    lines = stored(
        docs.select(*keys, F.explode(_line_keys(F.col(text))).alias("line")).select("_k1", "_k2", "line.*"), "lines"
    )
    common = stored(
        lines.where("first").groupBy("key").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_documents)
        .select("key"),
        "common_lines",
    )
    dropped = lines.join(common, "key").groupBy("_k1", "_k2").agg(F.collect_set("at").alias("_at"))
    found = source.join(dropped, ["_k1", "_k2"], "left")
    touched = F.when(F.col("_at").isNotNull(), F.col("_text"))
    return found.select(
        F.col("_doc").alias("doc"),
        F.coalesce(_without(touched, F.col("_at")), F.col("_text")).alias("kept"),
        (F.length("_text") - F.length(F.translate("_text", "\n", "")) + 1).alias("n_lines"),
        F.coalesce(F.size("_at"), F.lit(0)).alias("n_dropped"),
    ).withColumn("n_lines", F.coalesce("n_lines", F.lit(1)))


def drop_common_lines(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", min_documents: int = MIN_DOCUMENTS
) -> DataFrame:
    """``docs`` without the lines that many documents share; all other columns stay as they are."""
    found = split_off_common_lines(docs, doc_id, text, min_documents)

    def column(name: str) -> Column:
        return (F.col("kept") if name == text else F.col("doc")[name]).alias(name)

    return found.select(*map(column, docs.columns))
