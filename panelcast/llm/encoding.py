"""Byte-level BPE encoding and decoding of whole texts, however long.

A merge loop takes longer than in proportion to an unsplit text, so long texts
are encoded as a tree: halves first, in parallel, then joined. A join encodes a
growing window around the cut anew until its outer tokens agree with both
halves. Neighbouring tokens that merge with each other nowhere are what makes
an encoding, so the joined tokens are those of the whole text.
"""

from __future__ import annotations

from collections.abc import Callable
from pathlib import Path

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.vocabulary import byte_level_encoding

LEAF = 16_384
# Tokens on either side of a cut in the first window, and how many of its outer ones must agree.
WINDOW = 16
AGREE = 3
THREADS = 2


def _join(encoding: tiktoken.Encoding, left: list[int], right: list[int]) -> list[int]:
    size = WINDOW
    while True:
        before, after = left[-size:], right[:size]
        whole_left, whole_right = size >= len(left), size >= len(right)
        size *= 2
        try:
            window = encoding.decode_bytes(before + after).decode("utf-8")
        except UnicodeDecodeError:  # an edge lies within a character
            continue
        ids = encoding.encode(window, allowed_special="all")
        if (whole_left or ids[:AGREE] == before[:AGREE]) and (whole_right or ids[-AGREE:] == after[-AGREE:]):
            return left[: len(left) - len(before)] + ids + right[len(after) :]


def encode(encoding: tiktoken.Encoding, text: str, leaf: int = LEAF) -> list[int]:
    """Token ids of ``text``; strings of special tokens in it count as those."""
    if len(text) <= leaf:
        return encoding.encode(text, allowed_special="all")
    leaves = [text[at : at + leaf] for at in range(0, len(text), leaf)]
    parts = encoding.encode_batch(leaves, num_threads=THREADS, allowed_special="all")
    while len(parts) > 1:
        odd = parts[-1:] if len(parts) % 2 else []
        parts = [_join(encoding, a, b) for a, b in zip(parts[::2], parts[1::2], strict=False)] + odd
    return parts[0]


def decode(encoding: tiktoken.Encoding, ids: list[int]) -> str:
    """Text of token ids; bytes that form no character become U+FFFD."""
    return encoding.decode_bytes(ids).decode("utf-8", "replace")


def encoder(spark: SparkSession, tokenizer: str, leaf: int = LEAF) -> Callable[[Column], Column]:
    """A column function: text to struct (ids, decoded).

    ``ids`` are little-endian unsigned 32-bit numbers, ``decoded`` the text
    that they decode to. Null texts count as empty. ``tokenizer`` is the path
    of a byte-level tokenizer.json; the driver reads it and broadcasts its
    text, a few megabytes.
    """
    model = spark.sparkContext.broadcast(Path(tokenizer).read_text(encoding="utf-8"))

    @F.pandas_udf("ids binary, decoded string")
    def round_trip(texts: pd.Series) -> pd.DataFrame:
        encoding, rows = byte_level_encoding(model.value), []
        for text in texts:
            ids = encode(encoding, text or "", leaf)
            rows.append((np.array(ids, dtype="<u4").tobytes(), decode(encoding, ids)))
        return pd.DataFrame(rows, columns=["ids", "decoded"])

    return round_trip
