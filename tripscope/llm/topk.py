"""Exact search for the largest inner products over a pivot-distance index.

With one more component, sqrt(M^2 - |x|^2) for the largest norm M, all vectors have the same
norm, and the largest inner product with a query is the smallest distance to it. Each vector
is keyed by its nearest pivot and its distance from it. A block of the index is then an
annulus around a pivot. By the triangle inequality no vector in it is nearer to a query than
the query's distance from the annulus, so most of the index can be left out where vectors
cluster, and none of the result is lost where they don't.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripscope.llm.vectors import CANDIDATES, QUERIES, best_in_blocks, in_blocks, matrix
from tripscope.session import materialize

#: Pivots, taken from the vectors with the smallest hashes of their ids.
PIVOTS = 16


def _with_distances(vectors: DataFrame, pivots: np.ndarray, norm: float, nearest: bool) -> DataFrame:
    """``vectors`` keyed by pivot with the distance as ``place``: the nearest pivot, as the
    index keeps them, or every pivot. Queries have no additional component."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            values = matrix(batch["vector"])
            squares = (values ** 2).sum(1)
            more = np.sqrt(np.maximum(norm ** 2 - squares, 0)) if nearest else np.zeros(len(values))
            far = np.sqrt(np.maximum(
                (squares + more ** 2)[:, None] + norm ** 2 - 2 * (values @ pivots[:, :-1].T + more[:, None] * pivots[:, -1]), 0))
            keys = far.argmin(1)[:, None] if nearest else np.tile(np.arange(len(pivots)), (len(values), 1))
            rows = np.repeat(np.arange(len(values)), keys.shape[1])
            places = np.take_along_axis(far, keys, 1).ravel()
            yield pa.RecordBatch.from_arrays([
                pa.array(keys.ravel(), "int64"), pa.array(places), batch["id"].take(pa.array(rows)),
                batch["vector"].take(pa.array(rows))], ["key", "place", "id", "vector"])

    return vectors.select("id", "vector").mapInArrow(measure, "key long, place double, id long, vector array<double>")


def largest_products(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """For each query the ``k`` vectors with the largest inner product: ``query_id``,
    ``rank`` from 1, ``vec_id`` and ``score``.

    Both tables have ``id`` and ``vector``, all of one length. A query's own id is left out;
    ties go to the smaller id; a query with fewer than ``k`` others gets all of them.
    """
    vectors = materialize(vectors, "vectors")
    longest = vectors.agg(F.max(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x))).first()[0]
    if longest is None:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    norm = float(np.sqrt(longest))
    chosen = np.array([r[0] for r in vectors.orderBy(F.xxhash64("id")).limit(PIVOTS).select("vector").collect()])
    pivots = np.column_stack([chosen, np.sqrt(np.maximum(norm ** 2 - (chosen ** 2).sum(1), 0))])
    index = materialize(in_blocks(_with_distances(vectors, pivots, norm, nearest=True), CANDIDATES), "annuli")

    # First the annuli at a query's own distance from its nearest pivot, or else the outermost
    # there: their k-th best product bounds what is worth a look elsewhere.
    outer = F.broadcast(index.groupBy("key").agg(F.max("high").alias("outer")))  # a row for each pivot
    asked = materialize(_with_distances(queries, pivots, norm, nearest=False), "queries")
    near = asked.groupBy("id").agg(F.min(F.struct("place", "key", "vector")).alias("n")).select(
        F.col("n.key").alias("key"), F.col("n.place").alias("place"), "id", F.col("n.vector").alias("vector")) \
        .join(outer, "key").withColumn("place", F.least("place", "outer"))
    first = best_in_blocks(in_blocks(near, QUERIES), index, k, lambda at, low, high: (at >= low) & (at <= high)) \
        .where(F.col("rank") == k).select(F.col("query_id").alias("id"), F.col("score").alias("bound"))

    # |q - x|^2 = |q|^2 + M^2 - 2 q.x, so a product of at least ``bound`` lies within ``reach``.
    square = F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x)
    reach = F.sqrt(F.greatest(square + norm ** 2 - 2 * F.col("bound"), F.lit(0.0))) + 1e-6 * norm
    spread = asked.join(first, "id", "left").withColumn("reach", F.when(F.col("bound").isNull(), F.lit(4 * norm)).otherwise(reach))
    # Both numbers travel as components of the vector's own row.
    wide = spread.select("key", "place", "id", F.concat(F.array("reach"), "vector").alias("vector"))
    return _expand(in_blocks(wide, QUERIES), index, k)


def _expand(queries: DataFrame, index: DataFrame, k: int) -> DataFrame:
    """Search the annuli within each query's reach."""
    split = queries.withColumn("width", (F.size("vectors") / F.size("ids")).cast("int"))
    at = F.sequence(F.lit(0), F.size("ids") - 1)
    reach = F.transform(at, lambda i: F.get("vectors", i * F.col("width")))
    vectors = F.flatten(F.transform(at, lambda i: F.slice("vectors", i * F.col("width") + 2, F.col("width") - 1)))
    places = F.concat("places", reach)

    def worth(places: np.ndarray, low: float, high: float) -> np.ndarray:
        own, reach = places.reshape(2, -1)
        return (own - reach <= high) & (own + reach >= low)

    return best_in_blocks(split.withColumn("places", places).withColumn("vectors", vectors), index, k, worth)
