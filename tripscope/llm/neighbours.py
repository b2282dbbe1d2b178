"""Approximate nearest neighbours by multi-probe hashing.

A table hashes a vector by a few random projections, each cut into slots of equal width
(p-stable hashing). For a query, the chance that a neighbour at a typical distance lies in a
given slot follows from the normal distribution. Buckets are visited in the order of that
chance until a table is likely enough to have shown the neighbour. What the tables find is
merged and ranked by the exact measure. Tables have more buckets the more vectors there are, so
that a query sees a smaller share of a larger table.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripscope.llm.vectors import CANDIDATES, best_in_blocks, in_blocks, matrix
from tripscope.session import materialize

TABLES = 2
#: Buckets that a query enters together, as the bits of one number. A double holds up to 53 exactly.
REGION = 32
#: Vectors in a bucket, on average. Beyond 4 ** MOST_PROJECTIONS buckets they become larger.
BUCKET_ROWS, MOST_PROJECTIONS = 512, 10
#: Queries that are compared with a bucket at a time.
TOGETHER = 1024
#: Slots of a projection, in standard deviations of the projected vectors; the outer ones are open.
EDGES = np.array([-0.9, 0.0, 0.9])
#: Chance of a neighbour to be found, over all tables.
SUCCESS = 0.95
#: Vectors, by hash of id, from which spread and typical distances are measured.
FIT_ROWS = 4096


class Tables:
    """The hash functions, and how far neighbours are usually apart."""

    def __init__(self, sample: np.ndarray, k: int, rows: int, seed: int = 7):
        random = np.random.default_rng(seed)
        self.projections = min(max(round(math.log(max(rows, 1) / BUCKET_ROWS, len(EDGES) + 1)), 0), MOST_PROJECTIONS)
        self.centre = sample.mean(0)
        self.directions = random.standard_normal((TABLES, self.projections, sample.shape[1]))
        self.directions /= np.linalg.norm(self.directions, axis=2, keepdims=True)
        at = (sample - self.centre) @ self.directions.reshape(-1, sample.shape[1]).T
        self.spread = np.maximum(at.std(0), 1e-12).reshape(TABLES, self.projections)
        # The share of the sample that is as near as the k-th of all rows is; at least the nearest.
        products = sample[:256] @ sample.T
        place = max(1, round(k * len(sample) / max(rows, 1)))
        kth = -np.partition(-products, min(place, products.shape[1] - 1), axis=1)[:, min(place, products.shape[1] - 1)]
        # Such a neighbour is the query, shrunk by ``pull``, and a random rest of length ``rest``.
        norms = np.maximum((sample ** 2).sum(1), 1e-12)
        self.pull = float(np.clip(np.median(kth / norms[:256]), 0, 1))
        self.rest = math.sqrt(max(float(np.median(norms)) * (1 - self.pull ** 2), 1e-12))
        self.wanted = 1 - (1 - SUCCESS) ** (1 / TABLES)
        self.slots = np.array(list(itertools.product(range(len(EDGES) + 1), repeat=self.projections)), dtype=np.int8)

    def places(self, vectors: np.ndarray) -> np.ndarray:
        """Projections in standard deviations: vector, table, projection."""
        return np.einsum("nd,tpd->ntp", vectors - self.centre, self.directions) / self.spread

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """The bucket of each vector in each table."""
        slots = np.searchsorted(EDGES, self.places(vectors))
        own = slots @ (len(EDGES) + 1) ** np.arange(self.projections)[::-1]
        return own + np.arange(TABLES) * len(self.slots)

    def probes(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Row and bucket of every visit, as many as give the wanted chance."""
        deviation = self.rest / math.sqrt(vectors.shape[1]) / self.spread
        below = (EDGES - self.pull * self.places(vectors)[..., None]) / deviation[..., None]
        normal = 0.5 * (1 + np.vectorize(math.erf, otypes=[float])(below / math.sqrt(2)))
        ends = np.zeros((*normal.shape[:-1], 1))
        chance = np.diff(np.concatenate([ends, normal, ends + 1], axis=-1), axis=-1)
        whole = np.ones((*chance.shape[:2], len(self.slots)))
        for p in range(self.projections):
            whole *= chance[:, :, p, self.slots[:, p]]
        order = np.argsort(-whole, axis=-1)
        sums = np.cumsum(np.take_along_axis(whole, order, -1), axis=-1)
        row, table, nth = np.nonzero(sums - np.take_along_axis(whole, order, -1) < self.wanted)
        return row, order[row, table, nth] + table * len(self.slots)


def _in_regions(row: np.ndarray, bucket: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Visits of buckets as row, region, and the region's visited buckets as bits."""
    width = int(bucket.max(initial=0)) // REGION + 1
    both, at = np.unique(row * width + bucket // REGION, return_inverse=True)
    return both // width, both % width, np.bincount(at, weights=2.0 ** (bucket % REGION), minlength=len(both))


def _visited(places: np.ndarray, low: float, high: float) -> np.ndarray:
    """Which queries visit the bucket ``low`` of their region."""
    return places.astype(np.int64) >> int(low) & 1 == 1


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """For each query the ``k`` vectors with the largest inner products among those that its
    probes meet: ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``.

    Both tables have ``id`` and ``vector``. All vectors are in the index; zero vectors take no
    part; a query's own id is left out; ties go to the smaller id. Queries whose probes meet fewer
    than ``k`` vectors are compared with all.
    """
    def nonzero(table: DataFrame) -> DataFrame:
        return table.where(F.exists("vector", lambda x: x != 0))

    vectors = materialize(nonzero(vectors), "vectors")
    rows = vectors.count()
    if not rows:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    # Every task would send FIT_ROWS vectors to be sorted, so most of them are left out by their hashes before.
    lowest = vectors.where(F.xxhash64("id") <= min(int(2 ** 65 * FIT_ROWS / rows) - 2 ** 63, 2 ** 63 - 1))
    sample = np.array([r[0] for r in lowest.orderBy(F.xxhash64("id")).limit(FIT_ROWS).select("vector").collect()])
    tables = Tables(sample, k, rows)

    def own_buckets(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        return np.repeat(np.arange(len(values)), TABLES), tables.buckets(values).ravel(), np.zeros(TABLES * len(values))

    def probes(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        return _in_regions(*tables.probes(values))

    def all_buckets(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Those of the first table, which hold every vector once."""
        return _in_regions(np.repeat(np.arange(len(values)), len(tables.slots)), np.tile(np.arange(len(tables.slots)), len(values)))

    # Chances of all buckets are computed at once for so many vectors.
    most = max(1, min(512, (1 << 20) // len(tables.slots)))

    def enter(batches: Iterator[pa.RecordBatch], places: Callable) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, most):
                part = batch.slice(at, most)
                row, key, place = places(matrix(part["vector"]))
                yield pa.RecordBatch.from_arrays([
                    pa.array(key, "int64"), pa.array(place), part["id"].take(pa.array(row)),
                    part["vector"].take(pa.array(row))], ["key", "place", "id", "vector"])

    schema = "key long, place double, id long, vector array<double>"
    index = in_blocks(vectors.select("id", "vector").mapInArrow(lambda b: enter(b, own_buckets), schema), CANDIDATES) \
        .withColumns({"low": (F.col("key") % REGION).cast("double"), "high": (F.col("key") % REGION).cast("double"),
                      "key": F.floor(F.col("key") / REGION)})
    asked = nonzero(queries).select("id", "vector")

    def search(some: DataFrame, places: Callable) -> DataFrame:
        return best_in_blocks(in_blocks(some.mapInArrow(lambda b: enter(b, places), schema), TOGETHER), index, k, _visited)

    found = materialize(search(asked, probes), "neighbours")
    enough = found.groupBy("query_id").agg(F.count("*").alias("n")).where(F.col("n") >= min(k, rows))
    short = asked.join(enough, asked["id"] == enough["query_id"], "left_anti")
    if short.isEmpty():
        return found
    return found.join(enough, "query_id", "left_semi").unionByName(search(short, all_buckets))
