"""Hard negatives: for an anchor and a vector of its own label, the most similar ones of other labels.

Anchors are taken in parts of bounded size. Each part goes to all tasks, which compare it with their
candidates tile by tile: whole numbers, multiplied exactly by Strassen's method. Of each tile only
the best scores of each anchor are kept, first those of its own label, then, in a second pass, those
of other labels within a window around each positive. What tasks have kept is merged by Spark.
"""

from __future__ import annotations

import copy
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripscope.session import materialize, scratch_path

#: Numbers in the vectors of the anchors that are sent to tasks at a time, about.
NUMBERS = 1 << 20
#: Anchors and candidates that are multiplied at a time.
ROWS, TILE = 256, 1024
#: Products with a side of at most this length are made directly.
DIRECT = 32


def strassen(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The exact product of two int64 matrices, by seven products of halves in place of eight.

    Sides of odd length are padded with zeros. Sums in between may pass 64 bits and come back, so
    the result is right whenever it fits itself."""
    (m, k), n = a.shape, b.shape[1]
    if min(m, k, n) <= DIRECT:
        return a @ b
    a = np.pad(a, ((0, m % 2), (0, k % 2)))
    b = np.pad(b, ((0, k % 2), (0, n % 2)))
    (a11, a12), (a21, a22) = (np.hsplit(half, 2) for half in np.vsplit(a, 2))
    (b11, b12), (b21, b22) = (np.hsplit(half, 2) for half in np.vsplit(b, 2))
    both, low, right = strassen(a11 + a22, b11 + b22), strassen(a21 + a22, b11), strassen(a11, b12 - b22)
    left, high = strassen(a22, b21 - b11), strassen(a11 + a12, b22)
    down, across = strassen(a21 - a11, b11 + b12), strassen(a12 - a22, b21 + b22)
    whole = np.block([[both + left - high + across, right + high], [low + left, both - low + right + down]])
    return whole[:m, :n]


class Best:
    """The ``k`` best scores and ids of each of some rows, as far as seen. Empty places have id -1."""

    def __init__(self, rows: int, k: int):
        self.k = k
        self.scores = np.full((rows, k), np.iinfo("i8").min)
        self.ids = np.full((rows, k), -1, "i8")

    def add(self, rows: np.ndarray, scores: np.ndarray, ids: np.ndarray, allowed: np.ndarray) -> None:
        """Enter the ``allowed`` scores of ``rows`` with all of ``ids``; ties go to smaller ids."""
        # Only what reaches the last place can change it.
        row, column = np.nonzero(allowed & (scores >= self.scores[rows, -1][:, None]))
        if not len(row):
            return
        changed = np.unique(row)
        old = self.ids[rows[changed]] >= 0
        at = np.concatenate([np.repeat(changed, old.sum(1)), row])
        found = np.concatenate([self.scores[rows[changed]][old], scores[row, column]])
        names = np.concatenate([self.ids[rows[changed]][old], ids[column]])
        order = np.lexsort((names, -found, at))
        at, found, names = at[order], found[order], names[order]
        place = np.arange(len(at)) - np.searchsorted(at, at)
        keep = place < self.k
        self.scores[rows[at[keep]], place[keep]] = found[keep]
        self.ids[rows[at[keep]], place[keep]] = names[keep]

    def entries(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Row, id and score of every entry."""
        row, place = np.nonzero(self.ids >= 0)
        return row, self.ids[row, place], self.scores[row, place]


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """The rows of a list column, filled up with zeros or cut to ``width``."""
    lengths, values = np.diff(column.offsets.to_numpy()), column.flatten().to_numpy(zero_copy_only=False)
    whole = np.zeros((len(column), width), "i8")
    row = np.repeat(np.arange(len(column)), lengths)
    place = np.arange(len(values)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    fits = place < width
    whole[row[fits], place[fits]] = values[fits]
    return whole


@dataclass
class Alike:
    """Candidates of an anchor's own label, but not the anchor."""

    anchors: np.ndarray
    labels: np.ndarray

    def __call__(self, places: np.ndarray, nth: int, scores: np.ndarray, ids: np.ndarray, labels: np.ndarray) -> np.ndarray:
        return (self.labels[places][:, None] == labels) & (self.anchors[places][:, None] != ids)


@dataclass
class Within:
    """Candidates of other labels with scores from ``low`` to ``high``, which each positive sets."""

    labels: np.ndarray
    low: np.ndarray
    high: np.ndarray

    def __call__(self, places: np.ndarray, nth: int, scores: np.ndarray, ids: np.ndarray, labels: np.ndarray) -> np.ndarray:
        return (self.labels[places][:, None] != labels) \
            & (scores >= self.low[places, nth][:, None]) & (scores <= self.high[places, nth][:, None])


def _search(stored: DataFrame, anchors: pa.Table, best: Best, allowed: Alike | Within, k: int) -> DataFrame:
    """Look for the best candidates of each anchor, for each of ``best``'s rows that belongs to it.

    ``best`` has the same number of rows for every anchor. ``allowed`` tells from the anchors' places,
    the row's number among them, scores, ids and labels which candidates count. Gives the anchor's
    ``place``, the row's number as ``nth``, ``rank`` from 1, ``id`` and ``score``."""
    width = max(map(len, anchors["vector"].to_pylist()))
    left = _matrix(anchors["vector"].combine_chunks(), width)
    shared = stored.sparkSession.sparkContext.broadcast((left, best, allowed))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        left, best, allowed = shared.value
        best, each = copy.deepcopy(best), len(best.ids) // len(left)
        for batch in batches:
            for at in range(0, batch.num_rows, TILE):
                tile = batch.slice(at, TILE)
                ids, labels, right = tile["id"].to_numpy(), tile["label"].to_numpy(), _matrix(tile["vector"], width).T
                for first in range(0, len(left), ROWS):
                    scores = strassen(left[first:first + ROWS], right)
                    places = np.arange(first, first + len(scores))
                    for nth in range(each):
                        best.add(places * each + nth, scores, ids, allowed(places, nth, scores, ids, labels))
        row, found, scores = best.entries()
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (row // each, row % each, found, scores)], ["place", "nth", "id", "score"])

    order = Window.partitionBy("place", "nth").orderBy(F.desc("score"), "id")
    return stored.mapInArrow(search, "place long, nth long, id long, score long") \
        .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _mine(stored: DataFrame, anchors: pa.Table, positives: int, negatives: int, window: tuple[int, int]) -> DataFrame:
    """The hard negatives of some anchors."""
    own, kinds = anchors["id"].to_numpy(), anchors["label"].to_numpy()
    chosen = _search(stored, anchors, Best(len(own), positives), Alike(own, kinds), positives).collect()  # bounded as the anchors are
    # Whole numbers from ``low`` to ``high`` lie within the window; nothing does where there is no positive.
    low, high = np.ones((len(own), positives), "i8"), np.zeros((len(own), positives), "i8")
    for row in chosen:
        low[row.place, row.rank - 1] = -(-window[0] * row.score // 100)
        high[row.place, row.rank - 1] = window[1] * row.score // 100
    found = _search(stored, anchors, Best(len(own) * positives, negatives), Within(kinds, low, high), negatives)
    pairs = stored.sparkSession.createDataFrame(
        [(row.place, row.rank - 1, int(own[row.place]), row.id, row.score) for row in chosen],
        "place long, nth long, anchor_id long, positive_id long, positive_score long")
    return found.join(F.broadcast(pairs), ["place", "nth"]).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))


def hard_negatives(vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 10,
                   window: tuple[int, int] = (30, 90)) -> DataFrame:
    """``anchor_id``, ``positive_id``, ``rank`` from 1, ``negative_id``, ``positive_score``, ``negative_score``.

    Both tables have ``id``, ``label`` and ``vector``, whole numbers whose inner products fit into 64
    bits; shorter vectors count as filled up with zeros. Rows that lack any of the three or a component
    take no part, and one row stands for each id. An anchor's positives are the ``positives`` others of
    its label with the largest products. The negatives of each pair are the ``negatives`` vectors of
    other labels with the largest products from ``window[0]`` to ``window[1]`` percent of the
    positive's. Ties go to smaller ids; where there are fewer, all are returned.
    """
    spark = vectors.sparkSession
    # Products take far longer than reading, so small tables are spread as well.
    spread = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def usable(table: DataFrame) -> DataFrame:
        columns = (("id", "long"), ("label", "long"), ("vector", "array<long>"))
        rows = table.select(*[F.col(name).cast(kind).alias(name) for name, kind in columns]).where(
            F.col("id").isNotNull() & F.col("label").isNotNull() & (F.size("vector") > 0) & F.forall("vector", lambda x: x.isNotNull()))
        one = rows.repartition(spread, "id").groupBy("id").agg(F.min(F.struct("label", "vector")).alias("own"))
        return one.select("id", "own.label", "own.vector")

    stored, asked = materialize(usable(vectors), "vectors"), materialize(usable(anchors), "anchors")
    numbers = asked.agg(F.count("id") * F.max(F.size("vector"))).first()[0] or 0
    parts, path = -(-numbers // NUMBERS), scratch_path(spark, "hard-negatives")
    schema = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    spark.createDataFrame([], schema).write.parquet(path)
    for part in range(parts):
        own = asked.where(F.pmod(F.xxhash64("id"), F.lit(parts)) == part).toArrow()
        if own.num_rows:
            _mine(stored, own, positives, negatives, window).write.mode("append").parquet(path)
    return spark.read.schema(schema).parquet(path)
