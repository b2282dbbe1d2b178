"""Document quality from labelled examples.

Words are turned into vectors by random indexing: every word has a sparse random vector, and
its word vector adds those of the words around it. Rare words are known by their shape, so
capitals, symbols and numbers count although the words themselves are new. A document is the
mean of its word vectors; a small network scores it; a temperature fitted on rows that the
network hasn't seen makes the scores probabilities.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator
from itertools import compress
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripscope.llm.arrow import id_and_text, slices

#: Labelled rows that a model is fitted on at most, those with the smallest hashes of their ids.
FIT_ROWS = 6000
#: Components of a word vector, non-zero ones of a word's own, and words to either side.
SIZE, MARKS, AROUND = 64, 4, 2
#: A word is known by itself if it occurs so often in the fitted rows.
LEAST_COUNT = 20
#: Words whose numbers a worker remembers. More save little time and stay in its memory.
SEEN_WORDS = 100_000

#: Runs of capitals, of other letters, of digits and of one symbol shrink to one character.
_SHAPES = [(re.compile(pattern), shape) for pattern, shape in (
    ("[A-ZÀ-ÖØ-Þ]+", "A"), (r"[^\W\d_A]+", "a"), (r"\d+", "0"), (r"([^\w\s])\1*", r"\1"))]
_AGAIN = "the same word again"


def _own_vector(word: str) -> np.ndarray:
    """A word's sparse random vector; the same in every process."""
    random = np.random.default_rng(zlib.crc32(word.encode()))
    vector = np.zeros(SIZE, "f4")
    vector[random.choice(SIZE, MARKS, replace=False)] = random.choice([-1, 1], MARKS)
    return vector


class WordVectors:
    """Word vectors from the contexts in some texts."""

    def __init__(self, texts: list[str]):
        counts = Counter(w for text in texts for w in text.split())
        self._known = {w for w, n in counts.items() if n >= LEAST_COUNT}
        self._numbers: dict[str, int] = {_AGAIN: 0}
        rows = [self._read(text, learn=True) for text in texts]
        own = np.array([_own_vector(w) for w in self._numbers])
        context = np.zeros_like(own)
        for row in rows:
            for n in range(1, AROUND + 1):
                np.add.at(context, row[n:], own[row[:-n]])
                np.add.at(context, row[:-n], own[row[n:]])
        context /= np.maximum(np.linalg.norm(context, axis=1, keepdims=True), 1e-9)
        self.vectors = np.concatenate([own / np.sqrt(MARKS) + context, np.zeros((1, SIZE), "f4")])
        self._seen: dict[str, int] = {}

    def _name(self, word: str) -> str:
        if word in self._known:
            return word
        for pattern, shape in _SHAPES:
            word = pattern.sub(shape, word)
        return word

    def _read(self, text: str, learn: bool = False) -> np.ndarray:
        """The numbers of a text's words. Unknown shapes have the last number."""
        words = text.split()
        if learn:
            numbers = [self._numbers.setdefault(self._name(w), len(self._numbers)) for w in words]
        else:
            if len(self._seen) > SEEN_WORDS:
                self._seen.clear()
            for word in set(words).difference(self._seen):
                self._seen[word] = self._numbers.get(self._name(word), len(self._numbers))
            numbers = list(map(self._seen.__getitem__, words))
        found = np.array(numbers, "i8")
        again = list(compress(range(1, len(words)), map(eq, words[1:], words)))
        found[again] = 0
        return found

    def pool(self, text: str) -> np.ndarray:
        """The mean word vector; zeros for a text without words."""
        numbers = self._read(text)
        counts = np.bincount(numbers, minlength=1)
        used = np.flatnonzero(counts)
        return (counts[used] @ self.vectors[used]) / max(len(numbers), 1)


class Network:
    """Two layers and a temperature, fitted by Adam on the whole sample."""

    def __init__(self, inputs: np.ndarray, labels: np.ndarray, hidden: int = 32, steps: int = 1500, seed: int = 3):
        random = np.random.default_rng(seed)
        self.mean, self.scale = inputs.mean(0), inputs.std(0) + 1e-3
        checked = np.arange(len(labels)) % 5 == 0  # for the temperature alone
        x, y = self._scaled(inputs[~checked]), labels[~checked].astype("f8")
        self.temperature = 1.0
        self.weights = [random.standard_normal((SIZE, hidden)) / np.sqrt(SIZE), np.zeros(hidden),
                        random.standard_normal(hidden) / np.sqrt(hidden), np.zeros(1)]
        first, second = ([np.zeros_like(w) for w in self.weights] for _ in range(2))
        for step in range(1, steps + 1 if len(y) else 1):
            inner = np.maximum(x @ self.weights[0] + self.weights[1], 0)
            error = (1 / (1 + np.exp(-np.clip(inner @ self.weights[2] + self.weights[3], -30, 30))) - y) / len(y)
            back = np.outer(error, self.weights[2]) * (inner > 0)
            slopes = [x.T @ back + 1e-4 * self.weights[0], back.sum(0), inner.T @ error + 1e-4 * self.weights[2], error.sum(keepdims=True)]
            for w, g, a, b in zip(self.weights, slopes, first, second, strict=True):
                a += 0.1 * (g - a)
                b += 0.001 * (g * g - b)
                w -= 0.01 * (a / (1 - 0.9 ** step)) / (np.sqrt(b / (1 - 0.999 ** step)) + 1e-8)
        if checked.any() and len(y):
            logits, truth = self._logits(inputs[checked]), labels[checked]
            losses = {t: np.logaddexp(0, np.where(truth == 1, -logits, logits) / t).mean() for t in np.geomspace(0.25, 8, 41)}
            self.temperature = min(losses, key=losses.get)

    def _scaled(self, inputs: np.ndarray) -> np.ndarray:
        return np.clip((inputs - self.mean) / self.scale, -8, 8)

    def _logits(self, inputs: np.ndarray) -> np.ndarray:
        inner = np.maximum(self._scaled(inputs) @ self.weights[0] + self.weights[1], 0)
        return inner @ self.weights[2] + self.weights[3]

    def probabilities(self, inputs: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self._logits(inputs) / self.temperature, -30, 30)))


def held_out(id_col: str = "doc_id") -> Column:
    """Every fifth document by its id's checksum, never learned from."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def fit(docs: DataFrame, labels: DataFrame, label_col: str = "quality", fit_rows: int = FIT_ROWS,
        id_col: str = "doc_id", text_col: str = "text") -> tuple[WordVectors, Network]:
    """Fit word vectors and network on at most ``fit_rows`` labelled documents that aren't
    held out. Without any, all texts get the same score."""
    chosen = labels.select(F.col(id_col).cast("long").alias("doc_id"), F.col(label_col).cast("int").alias("label")) \
        .where(F.col("label").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out()) \
        .groupBy("doc_id").agg(F.min("label").alias("label")).orderBy(F.xxhash64("doc_id")).limit(fit_rows)
    rows = id_and_text(docs, id_col, text_col).join(F.broadcast(chosen), "doc_id") \
        .groupBy("doc_id").agg(F.min("text").alias("text"), F.min("label").alias("label")).orderBy("doc_id").collect()
    texts = [bytes(r.text).decode("utf-8", "replace") for r in rows]
    words = WordVectors(texts)
    inputs = np.array([words.pool(t) for t in texts]).reshape(-1, SIZE)
    if not len(inputs):
        inputs = np.zeros((1, SIZE))
        return words, Network(inputs, np.ones(1))
    return words, Network(inputs, np.array([r.label for r in rows]))


def score_documents(docs: DataFrame, model: tuple[WordVectors, Network], least: float = 0.3,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``held_out``, the ``score`` from 0 to 1 of each whole text (higher: better)
    and ``predicted``, 1 from ``least`` on. NULL and empty texts are scored as texts without
    words; repeated rows get a row each."""
    shared = docs.sparkSession.sparkContext.broadcast(model)  # bounded by the fitted rows

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, network = shared.value
        for whole in batches:
            for batch in slices(whole):
                inputs = [words.pool(t.decode("utf-8", "replace")) for t in batch.column("text").to_pylist()]
                found = network.probabilities(np.array(inputs).reshape(-1, SIZE))
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, "float64")], ["doc_id", "score"])

    return id_and_text(docs, id_col, text_col).mapInArrow(score, "doc_id long, score double").select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= least).cast("int").alias("predicted"))


def keep_good(docs: DataFrame, model: tuple[WordVectors, Network], least: float = 0.3, text_col: str = "text") -> DataFrame:
    """The rows of ``docs``, as they are, whose text scores at least ``least``. NULL and empty
    texts are scored as texts without words. Only the texts are sent to Python, and only the
    decisions come back."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("boolean")
    def good(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        words, network = shared.value
        for column in texts:
            parts = slices(pa.RecordBatch.from_arrays([column], ["text"]))
            inputs = [words.pool(t or "") for part in parts for t in part["text"].to_pylist()]
            yield pa.array(network.probabilities(np.array(inputs).reshape(-1, SIZE)) >= least)

    return docs.where(good(F.col(text_col)))
