"""Hidden Markov language model of word sequences.

A text is a sequence of words and an end. Hidden states follow one another by
fixed probabilities, and each emits a word. Baum-Welch counts, added up over the
partitions of the whole training corpus, train the model. The scaled forward
recursion then gives the exact probability of any text.

The vocabulary grows with the corpus, so no task holds it. States emit word
classes, a bounded number of them: frequent words have a class each, and the
others share classes by hash. A word's share of its class follows from its count.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from panelcast.llm.common import stored

STATES = 8
# Words with a class of their own, classes that the others share, and the class of the end.
OWN_CLASSES, SHARED_CLASSES = 8192, 8191
CLASSES = OWN_CLASSES + SHARED_CLASSES + 1
# Words whose counts every task knows; the others are looked up by a join.
KNOWN_WORDS = 1 << 17
# The training documents fall into parts of these sizes (of 64). The model settles on the first.
PARTS = (4, 4, 8, 16, 32)
SETTLING_ROUNDS = 8
SEGMENT = 64
TOKENS_AT_ONCE = 1 << 18
TOKENS_COUNTED_AT_ONCE = 1 << 22
_RESCALE = 8
_CACHED_WORDS = 400_000
_END = 0
# Expected counts travel as whole numbers, whose sum doesn't depend on their order.
_UNIT = 1 << 16


class _Hashes(dict):
    """64-bit hash of every word seen."""

    def __missing__(self, word: bytes) -> int:
        code = xxh64_intdigest(word)
        self[word] = code = code - (1 << 64) if code >> 63 else code
        return code

    def of(self, texts: pd.Series) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of the words and ends of all texts in a row, and the number in each text."""
        found, lengths = [], []
        for text in texts:
            if len(self) > _CACHED_WORDS:
                self.clear()
            words = (text or "").encode("utf-8", "surrogatepass").lower().split()
            found += [np.fromiter(map(self.__getitem__, words), np.int64, len(words)), np.array([_END])]
            lengths.append(len(words) + 1)
        return np.concatenate(found) if found else np.zeros(0, np.int64), np.array(lengths, dtype=np.int64)


def _count_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    hashes, found, size = _Hashes(), [], 0

    def counted() -> pd.DataFrame:
        words, n = np.unique(np.concatenate(found), return_counts=True)
        return pd.DataFrame({"word": words, "n": n})

    for batch in batches:
        words, _ = hashes.of(batch["text"])
        found, size = [*found, words], size + len(words)
        if size >= TOKENS_COUNTED_AT_ONCE:
            yield counted()
            found, size = [], 0
    if size:
        yield counted()


def word_counts(texts: DataFrame) -> DataFrame:
    """(word, n) of every word of the column ``text``, by the word's hash; 0 is the end of a text.

    Each task adds up its own words first.
    """
    counts = texts.select("text").mapInPandas(_count_words, "word long, n long")
    return counts.groupBy("word").agg(F.sum("n").alias("n"))


@dataclass
class Vocabulary:
    """Classes of all words, and the counts of the frequent ones (sorted by hash)."""

    words: np.ndarray
    counts: np.ndarray
    classes: np.ndarray
    # Sum of count + 1 over the words of each class, one unseen word included in the shared ones.
    class_totals: np.ndarray
    tokens: int
    distinct: int

    @staticmethod
    def of(counts: DataFrame) -> Vocabulary:
        """Summary of a stored table of ``word_counts``; at most ``KNOWN_WORDS`` of its rows reach the driver."""
        size = F.floor(F.log2("n")).cast("int")
        sizes = counts.groupBy(size.alias("size")).agg(F.count(F.lit(1)).alias("words"), F.sum("n").alias("n"))
        words = tokens = distinct = 0
        least = 64
        for row in sizes.orderBy(F.desc("size")).collect():
            words += row["words"]
            tokens, distinct = tokens + row["n"], distinct + row["words"]
            if words <= KNOWN_WORDS:
                least = row["size"]
        known = counts.where((size >= least) | (F.col("word") == _END)).toPandas().astype("int64")
        known = known.sort_values("word", ignore_index=True)
        if _END not in known["word"].values:
            known = pd.DataFrame({"word": [_END], "n": [0]})
        hashes, n = known["word"].to_numpy(), known["n"].to_numpy()
        classes = OWN_CLASSES + hashes % SHARED_CLASSES
        frequent = np.lexsort((hashes, -n))
        frequent = frequent[hashes[frequent] != _END][:OWN_CLASSES]
        totals = np.zeros(CLASSES)
        shared = F.pmod("word", F.lit(SHARED_CLASSES))
        sums = counts.groupBy(shared.alias("c")).agg(F.sum(F.col("n") + 1).alias("n")).toPandas().astype("int64")
        totals[OWN_CLASSES + sums["c"].to_numpy()] = sums["n"]
        apart = np.append(frequent, np.searchsorted(hashes, _END))
        np.subtract.at(totals, classes[apart], n[apart] + 1 if tokens else 0)
        totals[OWN_CLASSES:-1] += 1
        classes[apart] = [*range(len(frequent)), CLASSES - 1]
        totals[classes[apart]] = n[apart] + 1
        return Vocabulary(hashes, n, classes.astype("<u2"), totals, int(tokens), distinct)

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Class and count of each word; -1 for the count of words that only the whole table knows."""
        at = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
        known = self.words[at] == hashes
        return (
            np.where(known, self.classes[at], OWN_CLASSES + hashes % SHARED_CLASSES).astype("<u2"),
            np.where(known, self.counts[at], -1),
        )


def _classified(text: Column, vocabulary) -> Column:
    """Word classes of a text, with what the known words add to its score and the other words by hash."""
    fields = "classes binary, n_tokens long, n_known long, log_counts double, words array<long>, times array<long>"
    hashes = _Hashes()

    @F.pandas_udf(fields)
    def classified(texts: pd.Series) -> pd.DataFrame:
        words, lengths = hashes.of(texts)
        classes, counts = vocabulary.value.find(words)
        logs = np.log10(np.maximum(counts, 0) + 1.0)
        rows, end = [], 0
        for n in lengths:
            part = slice(end, end := end + n)
            others, times = np.unique(words[part][counts[part] < 0], return_counts=True)
            known = int(np.count_nonzero(counts[part] > 0))
            rows.append((classes[part].tobytes(), n, known, logs[part].sum(), others, times))
        return pd.DataFrame(rows, columns=[f.split()[0] for f in fields.split(", ")])

    return classified(text)


@dataclass
class Model:
    """Probabilities of the first state, of the next state (rows: from), and of each class (rows) in each state."""

    start: np.ndarray
    move: np.ndarray
    emit: np.ndarray

    @staticmethod
    def untrained(class_shares: np.ndarray, states: int, seed: int = 1) -> Model:
        """States that keep to themselves and emit like the corpus, with some noise to tell them apart."""
        emit = class_shares[:, None] * np.random.default_rng(seed).gamma(2.0, size=(len(class_shares), states))
        move = np.full((states, states), 0.1 / states) + 0.9 * np.eye(states)
        return Model(np.full(states, 1 / states), move, emit / emit.sum(axis=0))

    @staticmethod
    def from_counts(start: np.ndarray, move: np.ndarray, emit: np.ndarray, class_shares: np.ndarray) -> Model:
        """Most likely model for expected counts, smoothed by one token of each class in proportion to the corpus."""
        emit = emit + len(class_shares) * 0.1 * class_shares[:, None]
        start, move = start + 1, move + 1
        return Model(start / start.sum(), move / move.sum(axis=1, keepdims=True), emit / emit.sum(axis=0))


class Segments:
    """Texts cut into short segments that are computed side by side.

    A segment is a product of one matrix per word. These products link the
    segments of a text, so that its length only adds segments.
    """

    def __init__(self, model: Model, classes: np.ndarray, lengths: np.ndarray) -> None:
        self.model, self.lengths = model, lengths
        self.per_text = -(-lengths // SEGMENT)
        self.first = np.cumsum(self.per_text) - self.per_text
        within = np.arange(self.per_text.sum()) - np.repeat(self.first, self.per_text)
        begins = np.repeat(np.cumsum(lengths) - lengths, self.per_text) + within * SEGMENT
        self.sizes = np.minimum(np.repeat(lengths, self.per_text) - within * SEGMENT, SEGMENT)
        self.tokens = np.append(classes, np.zeros(SEGMENT, classes.dtype))
        self.begins = begins
        self.products, self.logs = self._products()
        self.before, self.totals = self._before()

    def _groups(self) -> Iterator[tuple[np.ndarray, np.ndarray, list[int]]]:
        """Segments of a bounded group, longest first, their tokens, and how many reach each position."""
        step = TOKENS_AT_ONCE // SEGMENT
        for at in range(0, len(self.sizes), step):
            chosen = at + np.argsort(-self.sizes[at : at + step], kind="stable")
            tokens = self.tokens[self.begins[chosen, None] + np.arange(SEGMENT)]
            reached = (self.sizes[chosen, None] > np.arange(SEGMENT)).sum(axis=0)
            yield chosen, tokens, reached.tolist()

    def _products(self) -> tuple[np.ndarray, np.ndarray]:
        k = len(self.model.start)
        products, logs = np.empty((len(self.sizes), k, k)), np.zeros(len(self.sizes))
        for chosen, tokens, reached in self._groups():
            current, log = np.tile(np.eye(k), (len(chosen), 1, 1)), np.zeros(len(chosen))
            for at, n in enumerate(reached):
                moved = (current[:n].reshape(-1, k) @ self.model.move).reshape(-1, k, k)
                np.multiply(moved, self.model.emit[tokens[:n, at]][:, None, :], out=current[:n])
                if at % _RESCALE == _RESCALE - 1 or at == SEGMENT - 1:
                    scale = current.max(axis=(1, 2))
                    current /= scale[:, None, None]
                    log += np.log10(scale)
            scale = current.max(axis=(1, 2))
            products[chosen], logs[chosen] = current / scale[:, None, None], log + np.log10(scale)
        return products, logs

    def _before(self) -> tuple[np.ndarray, np.ndarray]:
        """Distribution of the state before each segment, and each text's log10 probability."""
        before = np.empty((len(self.sizes), len(self.model.start)))
        totals = np.add.reduceat(self.logs, self.first) if len(self.first) else np.zeros(0)
        state = np.tile(self.model.start, (len(self.lengths), 1))
        for step in range(self.per_text.max(initial=0)):
            texts = np.flatnonzero(self.per_text > step)
            at = self.first[texts] + step
            before[at] = state[texts]
            moved = np.einsum("si,sij->sj", state[texts], self.products[at])
            scale = moved.sum(axis=1)
            totals[texts] += np.log10(scale)
            state[texts] = moved / scale[:, None]
        return before, totals

    def _behind(self) -> np.ndarray:
        """How likely the rest of the text is from each state after a segment, up to a factor."""
        behind = np.empty_like(self.before)
        state = np.ones((len(self.lengths), self.before.shape[1]))
        for step in range(self.per_text.max(initial=0)):
            texts = np.flatnonzero(self.per_text > step)
            at = self.first[texts] + self.per_text[texts] - 1 - step
            behind[at] = state[texts]
            moved = np.einsum("sij,sj->si", self.products[at], state[texts])
            state[texts] = moved / moved.sum(axis=1, keepdims=True)
        return behind

    def expected_counts(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Expected numbers of first states, state changes, and classes emitted by each state."""
        model, behind = self.model, self._behind()
        k = len(model.start)
        move, emit, first = np.zeros((k, k)), np.zeros(model.emit.shape), np.zeros((len(self.sizes), k))
        for chosen, tokens, reached in self._groups():
            forward = [self.before[chosen]]
            for at, n in enumerate(reached):
                state = (forward[-1][:n] @ model.move) * model.emit[tokens[:n, at]]
                forward.append(state / state.sum(axis=1, keepdims=True))
            rest, shares, seen = behind[chosen], [], []
            for at in range(SEGMENT - 1, -1, -1):
                n = reached[at]
                ahead = model.emit[tokens[:n, at]] * rest[:n]
                joint = (forward[at][:n] @ model.move) * ahead
                total = joint.sum(axis=1, keepdims=True)
                shares.append(joint / total)
                seen.append(tokens[:n, at])
                move += model.move * ((forward[at][:n] / total).T @ ahead)
                back = ahead @ model.move.T
                rest[:n] = back / back.sum(axis=1, keepdims=True)
            share, token = np.concatenate(shares), np.concatenate(seen)
            for state in range(k):
                emit[:, state] += np.bincount(token, share[:, state], len(emit))
            joint = self.before[chosen] * rest
            first[chosen] = joint / joint.sum(axis=1, keepdims=True)
        return first[self.first].sum(axis=0), move, emit


def _grouped(texts: pd.Series) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Classes of a bounded number of texts at a time, in a row, and their lengths."""
    group, size = [], 0
    for text in texts:
        group.append(np.frombuffer(text, "<u2"))
        size += len(group[-1])
        if size >= TOKENS_AT_ONCE:
            yield np.concatenate(group), np.array(list(map(len, group)))
            group, size = [], 0
    if group:
        yield np.concatenate(group), np.array(list(map(len, group)))


def baum_welch_round(texts: DataFrame, model: Model, class_shares: np.ndarray) -> Model:
    """One Baum-Welch round over the column ``classes`` of ``texts``.

    Every task returns its expected counts, a row for each class that it has
    seen; Spark adds them up. The driver gets one row for each class and state.
    """
    k, rows_of_emit = len(model.start), len(model.emit)
    shared = texts.sparkSession.sparkContext.broadcast(model)
    names = [f"s{i}" for i in range(k)]

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((rows_of_emit + k + 1, k))
        for batch in batches:
            for classes, lengths in _grouped(batch["classes"]):
                start, move, emit = Segments(shared.value, classes, lengths).expected_counts()
                total += np.vstack([emit, move, start])
        rows = np.flatnonzero(total.any(axis=1))
        yield pd.DataFrame(np.rint(total[rows] * _UNIT).astype(np.int64), columns=names).assign(row=rows)

    schema = ", ".join(f"{n} long" for n in names) + ", row long"
    sums = texts.select("classes").mapInPandas(counted, schema).groupBy("row").agg(*[F.sum(n).alias(n) for n in names])
    found = sums.toPandas().astype("int64")
    if found.empty:
        return model
    counts = np.zeros((rows_of_emit + k + 1, k))
    counts[found["row"]] = found[names].to_numpy() / _UNIT
    return Model.from_counts(counts[-1], counts[-1 - k : -1], counts[: -1 - k], class_shares)


def _log_probability(classes: Column, model) -> Column:
    @F.pandas_udf("double")
    def scored(texts: pd.Series) -> pd.Series:
        found = [Segments(model.value, *group).totals for group in _grouped(texts)]
        return pd.Series(np.concatenate(found) if found else [], dtype="float64")

    return scored(classes)


def score_texts(
    docs: DataFrame, training: Column, doc_id: str = "doc_id", text: str = "text", states: int = STATES
) -> DataFrame:
    """Log10 probability of every text under a model of those rows for which ``training`` holds.

    One row per document: doc_id, training, n_tokens (words and the end),
    n_known (those seen in training), train_tokens, base_score (by smoothed word
    counts alone) and score (by the hidden Markov model). Letters A-Z count as
    lower case. Null texts count as empty, and repeated rows each keep their own.
    Without training rows every word is unseen.
    """
    source = docs.select(
        F.col(doc_id).alias("doc_id"), F.coalesce(training, F.lit(False)).alias("training"), F.col(text).alias("text")
    )
    counts = stored(word_counts(source.where("training")), "word_counts")
    vocabulary = Vocabulary.of(counts)
    spark = docs.sparkSession
    dealt = F.pmod(F.xxhash64("doc_id", "text"), F.lit(sum(PARTS)))
    part = sum((F.when(dealt >= sum(PARTS[:i]), 1).otherwise(0) for i in range(1, len(PARTS))), F.lit(0))
    texts = source.select(
        "doc_id",
        "training",
        F.monotonically_increasing_id().alias("row"),
        part.alias("part"),
        _classified(F.col("text"), spark.sparkContext.broadcast(vocabulary)).alias("_c"),
    )
    texts = stored(texts.select("doc_id", "training", "row", "_c.*", "part"), "word_classes", "part")

    shares = vocabulary.class_totals / vocabulary.class_totals.sum()
    model, learned = Model.untrained(shares, states), texts.where("training")
    for number in [0] * SETTLING_ROUNDS + list(range(1, len(PARTS))):
        model = baum_welch_round(learned.where(F.col("part") == number), model, shares)
    model = baum_welch_round(learned, model, shares)

    # A word's share of its class is (count + 1) / class total; the counts come with the words.
    emit = model.emit / np.maximum(vocabulary.class_totals, 1)[:, None]
    scorer = spark.sparkContext.broadcast(Model(model.start, model.move, emit))
    rare = texts.select("row", F.explode(F.arrays_zip("words", "times")).alias("w")).select("row", "w.words", "w.times")
    rare = rare.join(counts, rare["words"] == counts["word"]).groupBy("row")
    rare = rare.agg(
        F.sum("times").alias("rare_known"), F.sum(F.col("times") * F.log10(F.col("n") + 1)).alias("rare_logs")
    )
    logs = F.col("log_counts") + F.coalesce("rare_logs", F.lit(0.0))
    smoothed = float(np.log10(vocabulary.tokens + vocabulary.distinct + 1))
    scored = texts.select("doc_id", "training", "row", "n_tokens", "n_known", "log_counts", _log_probability(F.col("classes"), scorer).alias("_p"))
    return scored.join(rare, "row", "left").select(
        "doc_id",
        "training",
        "n_tokens",
        (F.col("n_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(vocabulary.tokens).cast("long").alias("train_tokens"),
        (logs - F.col("n_tokens") * smoothed).alias("base_score"),
        (logs + F.col("_p")).alias("score"),
    )
