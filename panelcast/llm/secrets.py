"""Secret scanner: known key formats, and random strings found by two character models.

A string of letters, digits and ``+/_=-`` is compared under two first-order
Markov models of its characters, one of random strings and one of ordinary
identifiers. Its stretches with a high log-likelihood ratio count as secrets,
whatever ordinary text they are joined to.
Everything runs as built-in Spark functions.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.llm.common import hash_sample

KINDS = ("assign", "access", "hex", "random")
# Secrets by format: an assignment to a telling name, an access key id, a long hexadecimal run.
ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{12,}"
HEX = r"[0-9a-f]{32,}"
MIN_VALUE = 8
CANDIDATE = r"[A-Za-z0-9+/_=\x01-]{20,}"
# Fewer different characters make a ruler or a filler, not a random string.
MIN_DISTINCT = 6
ALPHABET = 67
MIN_LOG_RATIO = 12.0
TRAINING_DOCUMENTS = 4000
# Stands for the characters of secrets found by format.
_TAKEN = "\x01"
# A remainder of a string that is no longer than this goes with the secret beside it.
_SCRAP = 4

SPAN = "struct<start:int,kind:int,end:int>"
_CODES = 128


def _hits(text: Column, pattern: str, kind: int, keep, parts=None) -> Column:
    """Spans of the matches for which ``keep(match, second group)`` holds, in order.

    With ``parts``, the (start, end) that ``parts(match)`` finds within each of them instead.
    """
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(2)) if pattern == ASSIGN else matches
    found = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), matches.alias("hit"), values.alias("value"))

    def step(state: Column, x: Column) -> Column:
        start = state["at"] + F.length(x["gap"])
        end = start + F.coalesce(F.length(x["hit"]), F.lit(0))
        if parts is None:
            span = F.array(F.struct(start.alias("start"), F.lit(kind).alias("kind"), end.alias("end")))
        else:
            span = F.transform(
                parts(x["hit"]),
                lambda p: F.struct(
                    (start + p["start"]).alias("start"), F.lit(kind).alias("kind"), (start + p["end"]).alias("end")
                ),
            )
        good = x["hit"].isNotNull() & keep(x["hit"], x["value"])
        return F.struct(
            end.alias("at"), F.when(good, F.concat(state["spans"], span)).otherwise(state["spans"]).alias("spans")
        )

    none = F.array().cast(f"array<{SPAN}>")
    scanned = F.aggregate(found, F.struct(F.lit(0).alias("at"), none.alias("spans")), step, lambda s: s["spans"])
    return F.when(text.rlike(pattern), scanned).otherwise(none)


def transition_counts(samples: DataFrame, value: str, is_random: str) -> DataFrame:
    """Character transitions of labelled sample strings: (is_random, pair, n).

    ``pair`` is 128 times the code of the earlier character (0 at the start)
    plus that of the later one. Null samples and characters beyond ASCII are
    left out.
    """
    codes = F.filter(F.transform(F.split(F.col(value), ""), F.ascii), lambda c: (c > 0) & (c < _CODES))
    before = F.concat(F.array(F.lit(0)), F.col("_codes"))
    pairs = F.zip_with(before, F.col("_codes"), lambda a, b: a * _CODES + b)
    return (
        samples.select(F.col(is_random).alias("is_random"), codes.alias("_codes"))
        .select("is_random", F.explode(pairs).alias("pair"))
        .where(F.col("pair").isNotNull())
        .groupBy("is_random", "pair")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def fit_log_ratios(samples: DataFrame, value: str = "value", is_random: str = "is_random") -> list[float]:
    """Log-likelihood ratio of every character transition, random strings over identifiers.

    The counts brought to the driver are at most 2 x 128 x 128 rows, whatever
    the number of samples. Without samples every ratio is 0.
    """
    counts: dict[bool, dict[int, int]] = {True: {}, False: {}}
    for row in transition_counts(samples.where(F.col(is_random).isNotNull()), value, is_random).collect():
        counts[bool(row["is_random"])][row["pair"]] = row["n"]
    totals = {label: [0] * _CODES for label in counts}
    for label, pairs in counts.items():
        for pair, n in pairs.items():
            totals[label][pair // _CODES] += n

    def log_p(label: bool, pair: int) -> float:
        return math.log((counts[label].get(pair, 0) + 1) / (totals[label][pair // _CODES] + ALPHABET))

    return [round(log_p(True, p) - log_p(False, p), 3) for p in range(_CODES * _CODES)]


def training_samples(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", max_documents: int = TRAINING_DOCUMENTS
) -> DataFrame:
    """Labelled strings from at most about ``max_documents`` documents: (value, is_random).

    Random strings are digests of the texts in the usual alphabets. Identifiers
    are runs of plain words, alone and joined as programs and addresses join them.
    """
    texts = docs.select(F.col(doc_id).alias("_id"), F.col(text).alias("_text")).where(F.col("_text").isNotNull())
    some = hash_sample(texts, max_documents, "_id")
    digest = F.sha2("_text", 512)
    random = F.array(
        F.base64(F.unhex(digest)),
        F.translate(F.base64(F.unhex(digest)), "+/=", "-_"),
        digest,
        F.regexp_replace(F.upper(F.base64(F.unhex(digest))), "[^A-Z0-9]", ""),
    )
    words = F.regexp_extract_all("_text", F.lit(r"\b[A-Za-z]{2,}\b"), F.lit(0))
    triples = F.transform(F.sequence(F.lit(1), F.size("_words") - 2, F.lit(3)), lambda i: F.slice("_words", i, 3))
    forms = F.flatten(
        F.transform(
            triples,
            lambda t: F.array(
                F.array_join(t, "_"),
                F.array_join(t, "/"),
                F.array_join(t, "-"),
                F.array_join(F.transform(t, F.initcap), ""),
                F.array_join(t, ""),
                F.upper(F.array_join(t, "_")),
            ),
        )
    )
    identifiers = some.select(words.alias("_words")).where(F.size("_words") >= 3).select(F.explode(forms).alias("value"))
    # Dates and times are as ordinary as names.
    day = F.date_format(F.date_add(F.lit("1990-01-01").cast("date"), F.pmod(F.xxhash64("_text"), F.lit(15000)).cast("int")), "yyyy-MM-dd")
    identifiers = identifiers.unionByName(some.select(F.explode(F.array(day, F.concat_ws("/", day, day))).alias("value")))
    return some.select(F.explode(random).alias("value"), F.lit(True).alias("is_random")).unionByName(
        identifiers.select("value", F.lit(False).alias("is_random"))
    )


def _random_stretches(string: Column, table: Column, min_log_ratio: float) -> Column:
    """(start, end) of the stretches of a string whose log-likelihood ratios add up to ``min_log_ratio`` or more.

    A stretch ends at its largest sum, once the sum has fallen by
    ``min_log_ratio`` from there; the next one may start behind. So neither
    ordinary text nor another secret in the same string hides one. Stretches
    are widened to whole words, since their edges are uncertain.
    """

    def step(state: Column, char: Column) -> Column:
        code = F.ascii(char)
        ratio = F.coalesce(F.get(table, state["last"] * _CODES + code), F.lit(0.0))

        def moved(total: Column) -> Column:
            taken, joint, after = char == _TAKEN, ~char.rlike("[A-Za-z0-9]"), state["at"] + 1
            over = taken | (total <= 0) | (total <= state["peak"] - min_log_ratio)
            word = F.when(joint, state["at"]).otherwise(state["word"])
            first = F.when(word - state["free"] <= _SCRAP, state["free"]).otherwise(word)
            found = F.array(F.struct(state["start"].alias("start"), state["end"].alias("end")))
            return F.struct(
                after.alias("at"),
                F.when(taken, 0).otherwise(code).alias("last"),
                F.when(taken, after).otherwise(state["free"]).alias("free"),
                F.when(joint, after).otherwise(state["word"]).alias("word"),
                F.when(over, 0.0).otherwise(total).alias("sum"),
                F.when(state["sum"] > 0, state["start"]).otherwise(first).alias("start"),
                F.when(over, 0.0).otherwise(F.greatest(total, state["peak"])).alias("peak"),
                F.when(total >= state["peak"], after).otherwise(state["end"]).alias("end"),
                F.when(over & (state["peak"] >= min_log_ratio), F.concat(state["found"], found))
                .otherwise(state["found"])
                .alias("found"),
            )

        return F.transform(F.array(state["sum"] + ratio), moved)[0]

    whole, zero = {"at", "last", "free", "word", "start", "end"}, []
    for name in ("at", "last", "free", "word", "sum", "start", "peak", "end"):
        zero.append(F.lit(0 if name in whole else 0.0).alias(name))
    none = F.array().cast("array<struct<start:int,end:int>>").alias("found")
    # The mark at the end closes the last stretch.
    chars = F.split(F.concat(string, F.lit(_TAKEN)), "")
    found = F.aggregate(F.filter(chars, lambda c: c != ""), F.struct(*zero, none), step, lambda s: s["found"])

    def widened(x: Column) -> Column:
        rest = F.substring(string, x["end"] + 1, F.lit(2**31 - 1))
        more = F.regexp_extract(rest, rf"^(?:[^{_TAKEN}]{{0,{_SCRAP}}}(?=$|{_TAKEN})|[A-Za-z0-9]*=*)", 0)
        return F.struct(x["start"].alias("start"), (x["end"] + F.length(more)).alias("end"))

    def varied(x: Column) -> Column:
        own = F.substring(string, x["start"] + 1, x["end"] - x["start"])
        return F.size(F.array_distinct(F.split(own, ""))) >= MIN_DISTINCT

    return F.filter(F.array_distinct(F.transform(found, widened)), varied)


def _replaced(text: Column, spans: Column, mark) -> Column:
    """``text`` with ``mark(span, position)`` for each span; ``position`` is the end of all spans before."""

    def step(state: Column, span: Column) -> Column:
        before = F.substring(text, state["at"] + 1, F.greatest(span["start"] - state["at"], F.lit(0)))
        return F.struct(
            F.greatest(state["at"], span["end"]).alias("at"),
            F.concat(state["out"], before, mark(span, state["at"])).alias("out"),
        )

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    rest = F.lit(2**31 - 1)
    return F.when(F.size(spans) == 0, text).otherwise(
        F.aggregate(spans, start, step, lambda s: F.concat(s["out"], F.substring(text, s["at"] + 1, rest)))
    )


def secret_spans(text: Column, log_ratios: Sequence[float], min_log_ratio: float = MIN_LOG_RATIO) -> Column:
    """Secrets of a text as (start, kind, end) in code points, end exclusive, by start.

    ``kind`` indexes ``KINDS``. Spans of the formats are all kept; random
    strings are sought in what these leave. Null and empty texts have no spans.
    """
    text = F.coalesce(text, F.lit(""))
    table = F.split(F.lit(",".join(map(str, log_ratios))), ",").cast("array<double>")
    formats = F.concat(
        _hits(text, ASSIGN, 0, lambda _, value: F.length(value) >= MIN_VALUE),
        _hits(text, ACCESS, 1, lambda *_: F.lit(True)),
        _hits(text, HEX, 2, lambda *_: F.lit(True)),
    )

    def taken(span: Column, at: Column) -> Column:
        return F.repeat(F.lit(_TAKEN), F.greatest(span["end"] - F.greatest(at, span["start"]), F.lit(0)))

    def with_random(spans: Column) -> Column:
        random = F.transform(
            F.array(_replaced(text, spans, taken)),
            lambda left: _hits(
                left,
                CANDIDATE,
                3,
                lambda hit, _: F.size(F.array_distinct(F.split(hit, ""))) >= MIN_DISTINCT,
                lambda hit: _random_stretches(hit, table, min_log_ratio),
            ),
        )[0]
        return F.array_sort(F.concat(spans, random))

    return F.transform(F.array(F.array_sort(formats)), with_random)[0]


def scan_secrets(docs: DataFrame, log_ratios: Sequence[float], doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its id and its secrets (see ``secret_spans``)."""
    return docs.select(F.col(doc_id).alias("doc_id"), secret_spans(F.col(text), log_ratios).alias("secrets"))


def redact_secrets(
    docs: DataFrame, log_ratios: Sequence[float], text: str = "text", mark: str = "[secret]"
) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mark``; all other columns and texts stay.

    Overlapping secrets become one mark. Null texts stay null.
    """
    source = F.col(text)

    def marked(span: Column, at: Column) -> Column:
        return F.when(span["start"] >= at, F.lit(mark)).otherwise(F.lit(""))

    spans = F.array(secret_spans(source, log_ratios))
    return docs.withColumn(text, F.transform(spans, lambda s: _replaced(source, s, marked))[0])


def spans_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")
