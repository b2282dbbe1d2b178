"""Language identification with hyperdimensional profiles.

Every letter has a fixed random vector of ones and minus ones. Three letters in a row are bound
into one vector: the product of their letter vectors, each rotated by its place, so that order
counts. A text is the sum of its bound vectors, a language the sum of its texts. A text speaks
the language whose sum points most nearly in its own direction.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripscope.llm.arrow import id_and_text, slices

#: Components of a vector.
SIZE = 1024
#: Three-letter groups that are bound at a time, and letters whose vectors a worker keeps.
GROUPS, LETTERS = 4096, 20_000
SPACE = 32
#: What a text without letters is said to speak.
UNKNOWN = "und"


@functools.cache
def _letters() -> np.ndarray:
    """The lower-case letter of each code point, a space for all that isn't a letter."""
    return np.array([ord(chr(c).lower()[0]) if chr(c).isalpha() else SPACE for c in range(0x110000)], "u4")


class LetterVectors:
    """Letter vectors, made when a letter is first met and the same in every process."""

    def __init__(self):
        self._places = np.full(0x110000, -1, "i4")
        self._turned = np.zeros((3, 256, SIZE), "i1")
        self._count = 0

    def _place(self, letters: np.ndarray) -> np.ndarray:
        new = np.unique(letters[self._places[letters] < 0])
        if self._count + len(new) > LETTERS:
            self._places[:], self._count = -1, 0
            new = np.unique(letters)
        while self._count + len(new) > self._turned.shape[1]:
            self._turned = np.concatenate([self._turned, np.zeros_like(self._turned)], axis=1)
        for letter in new:
            own = np.random.default_rng(int(letter)).integers(0, 2, SIZE, "i1") * 2 - 1
            for turn in range(3):
                self._turned[turn, self._count] = np.roll(own, turn)
            self._places[letter] = self._count
            self._count += 1
        return self._places[letters]

    def bundle(self, groups: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """The sum of the bound vectors of ``groups``, each as often as it occurs."""
        total = np.zeros(SIZE)
        for at in range(0, len(groups), GROUPS):
            part = groups[at:at + GROUPS]
            first, second, third = self._place(np.stack([part >> 42, part >> 21 & 0x1FFFFF, part & 0x1FFFFF]))
            bound = self._turned[2, first] * self._turned[1, second] * self._turned[0, third]
            total += counts[at:at + GROUPS].astype("f4") @ bound.astype("f4")
        return total


def letter_groups(text: str) -> np.ndarray:
    """All runs of three letters as numbers; whatever lies between words is one space."""
    found = _letters()[np.frombuffer(f" {text} ".encode("utf-32-le", "replace"), "u4")].astype("i8")
    found = found[np.concatenate([[True], (found[1:] != SPACE) | (found[:-1] != SPACE)])]
    return found[:-2] << 42 | found[1:-1] << 21 | found[2:]


def learn_languages(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> dict[str, np.ndarray]:
    """A vector for each language, from all rows of ``docs`` with a text and a language.

    Tasks add up their own rows; Spark adds up the tasks. What reaches the driver is one vector
    for each distinct language code."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vectors, sums = LetterVectors(), {}
        for whole in batches:
            for batch in slices(whole):
                texts: dict[str, list[np.ndarray]] = {}
                for text, lang in zip(batch["text"].to_pylist(), batch["lang"].to_pylist(), strict=True):
                    texts.setdefault(lang, []).append(letter_groups(text.decode("utf-8", "replace")))
                for lang, groups in texts.items():
                    sums[lang] = sums.get(lang, 0) + vectors.bundle(*np.unique(np.concatenate(groups), return_counts=True))
        for lang, total in sums.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * SIZE), pa.array(np.arange(SIZE)), pa.array(total.astype("i8"))], ["lang", "place", "part"])

    rows = docs.select(F.coalesce(F.col(text_col).cast("binary"), F.lit(b"")).alias("text"), F.col(lang_col).alias("lang"))
    sums = rows.where(F.col("lang").isNotNull()).mapInArrow(add, "lang string, place long, part long") \
        .groupBy("lang", "place").agg(F.sum("part").alias("total"))
    languages: dict[str, np.ndarray] = {}
    for lang, place, total in sums.collect():
        languages.setdefault(lang, np.zeros(SIZE))[place] = total
    return {lang: vector for lang, vector in languages.items() if vector.any()}


def identify_languages(docs: DataFrame, languages: dict[str, np.ndarray],
                       id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score``, the cosine between a whole text and the language
    (0 at least). Texts that are NULL or have no letter, and all texts if no language was learned,
    get ``und`` and 0. Equal cosines go to the smaller code; repeated rows get a row each."""
    codes = sorted(languages)
    wanted = np.array([languages[c] / np.linalg.norm(languages[c]) for c in codes]).reshape(-1, SIZE)

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vectors = LetterVectors()
        for whole in batches:
            for batch in slices(whole):
                found, scores = [], []
                for text in batch["text"].to_pylist():
                    groups = letter_groups(text.decode("utf-8", "replace"))
                    if not len(groups) or not codes:
                        found.append(UNKNOWN)
                        scores.append(0.0)
                        continue
                    own = vectors.bundle(*np.unique(groups, return_counts=True))
                    cosines = np.round(wanted @ own / max(np.linalg.norm(own), 1e-9), 9)
                    found.append(codes[cosines.argmax()])
                    scores.append(float(np.clip(cosines.max(), 0, 1)))
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"], pa.array(found, "string"), pa.array(scores, "float64")], ["doc_id", "lang_pred", "score"])

    return id_and_text(docs, id_col, text_col).mapInArrow(identify, "doc_id long, lang_pred string, score double")
