"""Blocks of vectors, and the search of query blocks in candidate blocks."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Vectors in a block: what one numpy product takes at a time.
CANDIDATES, QUERIES = 2048, 256
#: Results that a task holds back, to merge those of the same query before they are shuffled.
HELD_BACK = 1 << 18


def usable_vectors(table: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``id`` and ``vector`` (doubles) of every row that can be searched: not NULL, without
    NULL, infinite or NaN components, and with an id. Rows that repeat an id count once."""
    vector = F.col(vector_col).cast("array<double>")
    rows = table.select(F.col(id_col).cast("long").alias("id"), vector.alias("vector")).where(
        F.col("id").isNotNull() & (F.size("vector") > 0)
        & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
    return rows.groupBy("id").agg(F.min("vector").alias("vector"))


def matrix(column: pa.Array) -> np.ndarray:
    """The rows of a list column, all of one length."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def in_blocks(rows: DataFrame, most: int) -> DataFrame:
    """``rows`` (``key``, ``place``, ``id``, ``vector``) in runs of one key, sorted by place, of
    at most ``most``: ``key``, ``low`` and ``high`` place, and the ``places``, ``ids`` and
    ``vectors`` one after another. Range partitions split keys of any size."""

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, places = batch["key"].to_numpy(), batch["place"].to_numpy()
            ids, values = batch["id"].to_numpy(), matrix(batch["vector"])
            cuts = np.concatenate([[0], np.flatnonzero(keys[1:] != keys[:-1]) + 1, [len(keys)]])
            for a, b in zip(cuts[:-1], cuts[1:], strict=True):
                for at in range(a, b, most):
                    own = slice(at, min(at + most, b))
                    yield pa.RecordBatch.from_arrays([
                        pa.array([keys[at]]), pa.array([places[own][0]]), pa.array([places[own][-1]]),
                        *[pa.array([x], pa.list_(t)) for x, t in (
                            (places[own], pa.float64()), (ids[own], pa.int64()), (values[own].ravel(), pa.float64()))]],
                        ["key", "low", "high", "places", "ids", "vectors"])

    return rows.select("key", "place", "id", "vector").repartitionByRange("key", "place", "id") \
        .sortWithinPartitions("key", "place", "id").mapInArrow(
            gather, "key long, low double, high double, places array<double>, ids array<long>, vectors array<double>")


def best_of(found: list[tuple[np.ndarray, np.ndarray, np.ndarray]], k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The first ``k`` different results of each query among ``(query, id, score)`` arrays."""
    asked, ids, scores = (np.concatenate(part) for part in zip(*found, strict=True))
    order = np.lexsort((ids, -scores, asked))
    asked, ids, scores = asked[order], ids[order], scores[order]
    new = np.ones(len(asked), bool)
    new[1:] = (asked[1:] != asked[:-1]) | (ids[1:] != ids[:-1])
    asked, ids, scores = asked[new], ids[new], scores[new]
    keep = np.arange(len(asked)) - np.searchsorted(asked, asked) < k
    return asked[keep], ids[keep], scores[keep]


class _Bounds:
    """The ``k``-th best score that a task has seen of each query: nothing below it can be in the result."""

    def __init__(self, k: int):
        self.k, self.asked, self.scores = k, np.empty(0, np.int64), np.empty(0)

    def learn(self, asked: np.ndarray, scores: np.ndarray) -> None:
        """From the results of :func:`best_of`."""
        kth = np.arange(len(asked)) - np.searchsorted(asked, asked) == self.k - 1
        if len(self.asked) > 4 * HELD_BACK:  # forgotten bounds cost time, not results
            self.asked, self.scores = self.asked[:0], self.scores[:0]
        asked, scores = np.concatenate([self.asked, asked[kth]]), np.concatenate([self.scores, scores[kth]])
        order = np.lexsort((scores, asked))
        asked, scores = asked[order], scores[order]
        last = np.append(asked[1:] != asked[:-1], True)[:len(asked)]
        self.asked, self.scores = asked[last], scores[last]

    def of(self, asked: np.ndarray) -> np.ndarray:
        if not len(self.asked):
            return np.full(len(asked), -np.inf)
        at = np.minimum(np.searchsorted(self.asked, asked), len(self.asked) - 1)
        return np.where(self.asked[at] == asked, self.scores[at], -np.inf)


def best_in_blocks(queries: DataFrame, candidates: DataFrame, k: int,
                   worth: Callable[[np.ndarray, float, float], np.ndarray] | None = None) -> DataFrame:
    """The ``k`` largest inner products of each query with candidates of the same key:
    ``query_id``, ``rank``, ``vec_id`` and ``score``; ties go to the smaller id.

    Both sides are tables of :func:`in_blocks`. ``worth`` tells from the queries' places and
    a block's lowest and highest place which queries have to look into it.
    """
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        size = 0
        bounds = _Bounds(k)
        for found in compare(batches, bounds):
            held.append(found)
            size += len(found[0])
            if size > HELD_BACK:
                held = [best_of(held, k)]
                bounds.learn(held[0][0], held[0][2])
                if 2 * len(held[0][0]) > HELD_BACK:
                    yield results(held.pop())
                size = len(held[0][0]) if held else 0
        if held:
            yield results(best_of(held, k))

    def results(found: tuple[np.ndarray, np.ndarray, np.ndarray]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(part) for part in found], ["query_id", "vec_id", "score"])

    def compare(batches: Iterator[pa.RecordBatch], bounds: _Bounds) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        for batch in batches:
            for n in range(batch.num_rows):
                asked, ids, places = (np.asarray(batch[c][n].values) for c in ("asked", "ids", "places"))
                left = np.asarray(batch["queries"][n].values).reshape(len(asked), -1)
                right = np.asarray(batch["vectors"][n].values).reshape(len(ids), -1)
                if worth is not None:
                    use = worth(places, batch["low"][n].as_py(), batch["high"][n].as_py())
                    asked, left = asked[use], left[use]
                if not len(asked):
                    continue
                scores = left @ right.T
                scores[asked[:, None] == ids] = -np.inf
                # Everything that ties with the k-th stays; the ranks decide.
                least = bounds.of(asked)
                many = np.flatnonzero(np.count_nonzero(scores >= least[:, None] - 1e-9, axis=1) > k)
                if len(many):
                    least[many] = np.maximum(least[many], np.partition(scores[many], -k, axis=1)[:, -k])
                row, column = np.nonzero((scores >= least[:, None] - 1e-9) & (scores > -np.inf))
                if not len(row):
                    continue
                # Summed pair by pair: a matrix product rounds differently from block to block.
                exact = (left[row] * right[column]).sum(1)
                yield best_of([(asked[row], ids[column], exact)], k)

    asked = queries.select("key", F.col("ids").alias("asked"), "places", F.col("vectors").alias("queries"))
    # Spark takes rows that Python makes for as many as went in, and would send either side whole to all executors.
    pairs = asked.join(candidates.select("key", "low", "high", "ids", "vectors").hint("merge"), "key")
    found = pairs.drop("key").mapInArrow(search, "query_id long, vec_id long, score double").distinct()
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k) \
        .select("query_id", "rank", "vec_id", "score")
