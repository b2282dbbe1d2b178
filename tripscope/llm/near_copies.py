"""Groups of near-duplicate texts by bottom-k sketches of their word shingles.

Texts are alike if 100 * |A & B| >= ``percent`` * |A | B| for their sets of hashed shingles.

1. One hash function orders all shingles; the ``SKETCH`` smallest of a text are its sketch.
   Texts with equal sets become one node.
2. An inverted list holds the nodes that retain a value. Alike nodes retain many values in
   common, so a node is entered in the lists of a few of its values only.
3. Within a list the sketch of the union estimates the similarity of two nodes. Those that
   could be alike form clusters, which are a few nodes large as a rule.
4. Within a cluster the full sets are compared. Links between them give the groups.

Lists and clusters of any size are dealt out in pairs of blocks, and a block pair reports
no more links than connect its nodes, so nothing grows with the square of a group's size
but the numeric work on blocks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripscope.llm.arrow import id_and_text, int_lists, slices
from tripscope.llm.components import connected_components
from tripscope.session import materialize

SKETCH = 64  # also the bits of a long, which mark common values
#: A list longer than this is common: its value says little about a text.
COMMON = 1000
#: Values by which a node is entered in lists: among those that aren't common, and among
#: all if more than ``MOSTLY`` of its sketch are common. Texts that are 75 % alike share
#: none of these with a probability below one in a hundred thousand.
RARE_KEYS, COMMON_KEYS, MOSTLY = 16, 10, 0.4
#: How far below the limit an estimate may lie: over four standard deviations.
SLACK = 0.25
#: Nodes in a block, when sketches and when full sets are compared.
SKETCH_BLOCK, SET_BLOCK = 1024, 256
#: Words whose hashes a worker remembers. More save little time and stay in its memory.
KNOWN_WORDS = 100_000

_MIX = np.uint64(0x9E3779B97F4A7C15)
_SHIFT = np.uint64(29)


class Shingler:
    """Sets of hashed word shingles; remembers the hashes of words."""

    def __init__(self, words: int):
        self.words = words
        self._known: dict[bytes, bytes] = {}

    def __call__(self, text: bytes) -> np.ndarray:
        """The distinct hashed shingles of a text, sorted. A shorter text is one shingle."""
        words = text.lower().split()
        known = self._known
        if len(known) > KNOWN_WORDS:
            known.clear()
        for word in set(words).difference(known):
            known[word] = hashlib.blake2b(word, digest_size=8).digest()
        hashes = np.frombuffer(b"".join(map(known.__getitem__, words)), "<u8")
        if not len(hashes):
            return hashes
        size = min(self.words, len(hashes))
        last = len(hashes) - size + 1
        mixed = np.full(last, size, "u8")
        for k in range(size):
            mixed = (mixed ^ hashes[k:last + k]) * _MIX
            mixed ^= mixed >> _SHIFT
        return np.unique(mixed >> np.uint64(1))  # positive as a signed number, too


def sketches(docs: DataFrame, words: int, id_col: str, text_col: str) -> DataFrame:
    """``doc_id``, ``n_shingles``, a digest of the set as ``node`` and its ``sketch``."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingles = Shingler(words)

        def described(text: bytes) -> tuple[int, bytes | None, bytes]:
            """What is kept of a text; its full set is let go before the next one's is made."""
            own = shingles(text)
            node = hashlib.blake2b(own.tobytes(), digest_size=16).digest() if len(own) else None
            return len(own), node, own[:SKETCH].tobytes()

        for batch in batches:
            rows = [described(t) for part in slices(batch) for t in part.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), pa.array([size for size, _, _ in rows], "int64"),
                pa.array([node for _, node, _ in rows], "binary"), int_lists([least for _, _, least in rows], 8)],
                ["doc_id", "n_shingles", "node", "sketch"])

    return id_and_text(docs, id_col, text_col).mapInArrow(
        sketch, "doc_id long, n_shingles long, node binary, sketch array<long>")


def _common(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """How many values each set on the left has in common with each on the right."""
    one, other = np.concatenate(left), np.concatenate(right)
    values = np.intersect1d(one, other)
    at, to = np.searchsorted(values, one), np.searchsorted(values, other)
    rows = np.repeat(np.arange(len(left)), [len(s) for s in left])
    columns = np.repeat(np.arange(len(right)), [len(s) for s in right])
    if len(values):
        at, to = np.minimum(at, len(values) - 1), np.minimum(to, len(values) - 1)
        keep, hold = values[at] == one, values[to] == other
        rows, at, columns, to = rows[keep], at[keep], columns[hold], to[hold]
    counts = np.zeros((len(left), len(right)), "f4")
    for start in range(0, len(values), 4096):
        a, b = (np.zeros((len(s), min(4096, len(values) - start)), "f4") for s in (left, right))
        keep, hold = (at >= start) & (at < start + 4096), (to >= start) & (to < start + 4096)
        a[rows[keep], at[keep] - start] = 1
        b[columns[hold], to[hold] - start] = 1
        counts += a @ b.T
    return counts.astype("i8")


def _estimated(percent: int) -> Callable[[list, list, np.ndarray, np.ndarray], np.ndarray]:
    """Pairs of sketches whose sets may be ``percent`` alike."""
    least = percent / 100 - SLACK

    def alike(left: list, right: list, sizes: np.ndarray, others: np.ndarray) -> np.ndarray:
        shared = _common(left, right)
        # The sketch of a union reaches up to the smaller of the two largest values, unless
        # a sketch is a whole set.
        top = [s[-1] if n > len(s) else np.iinfo("i8").max for s, n in zip(left, sizes, strict=True)]
        end = [s[-1] if n > len(s) else np.iinfo("i8").max for s, n in zip(right, others, strict=True)]
        own = np.stack([np.searchsorted(s, end, "right") for s in left])
        theirs = np.stack([np.searchsorted(s, top, "right") for s in right]).T
        close = 100 * np.minimum(sizes[:, None], others) >= percent * np.maximum(sizes[:, None], others)
        return close & (shared >= least * (own + theirs - shared)) & (shared > 0)
    return alike


def _exact(percent: int) -> Callable[[list, list, np.ndarray, np.ndarray], np.ndarray]:
    def alike(left: list, right: list, sizes: np.ndarray, others: np.ndarray) -> np.ndarray:
        shared = _common(left, right)
        return (shared > 0) & (100 * shared >= percent * (sizes[:, None] + others - shared))
    return alike


def _spanning(alike: np.ndarray) -> list[tuple[int, int]]:
    """As few of the pairs (row, column) as connect all that ``alike`` connects."""
    links, rows, columns = [], alike.any(1), np.ones(alike.shape[1], bool)
    while rows.any():
        todo = [int(rows.argmax())]
        rows[todo[0]] = False
        while todo:
            row = todo.pop()
            for column in np.flatnonzero(alike[row] & columns).tolist():
                columns[column] = False
                links.append((row, column))
                more = np.flatnonzero(alike[:, column] & rows)
                links += [(r, column) for r in more.tolist()]
                rows[more] = False
                todo += more.tolist()
    return links


def _links(members: DataFrame, alike: Callable[[list, list, np.ndarray, np.ndarray], np.ndarray], size: int) -> DataFrame:
    """Links (``a``, ``b``) between nodes of the same ``key``, as few as connect them.

    ``members``: ``key`` and how many ``members`` it has, ``node``, ``size`` and the sorted
    ``values`` of each. A key's nodes are dealt into blocks of about ``size``, and each pair
    of blocks is compared in one task.
    """
    blocks = F.ceil(F.col("members") / size).cast("int")
    block = F.pmod(F.xxhash64("node"), blocks).cast("int").alias("block")
    pairs = members.select("*", block, blocks.alias("blocks")).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    dealt = pairs.select("key", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"),
                         "block", "node", "size", "values")
    ordered = dealt.repartition("key", "i", "j").sortWithinPartitions("key", "i", "j", "block")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _groups(batches, 3):
            nodes, block = rows["node"], np.array(rows["block"])
            sizes, values = np.array(rows["size"]), rows["values"]
            cut = int((block == block[0]).sum())
            if cut == len(nodes):
                if rows["i"][0] != rows["j"][0]:
                    continue  # the other block is empty
                cut = 0
            left = slice(0, cut or None)
            found = alike(values[left], values[cut:], sizes[left], sizes[cut:])
            if not cut:
                np.fill_diagonal(found, False)
            links = _spanning(found)
            if links:
                yield pa.RecordBatch.from_arrays([pa.array([nodes[a] for a, _ in links], "binary"),
                                                  pa.array([nodes[cut + b] for _, b in links], "binary")], ["a", "b"])

    return ordered.mapInArrow(compare, "a binary, b binary")


def _groups(batches: Iterator[pa.RecordBatch], keys: int) -> Iterator[dict[str, list]]:
    """Runs of rows that agree in the first ``keys`` columns, also across batches."""
    last, held = None, None
    for batch in batches:
        columns = {}
        for name, column in zip(batch.schema.names, batch.columns, strict=True):
            if name == "values":
                flat, ends = column.values.to_numpy(), column.offsets.to_numpy()
                columns[name] = [flat[a:b] for a, b in zip(ends[:-1], ends[1:], strict=True)]
            else:
                columns[name] = column.to_pylist()
        start = 0
        tags = list(zip(*list(columns.values())[:keys], strict=True))
        for at in range(1, len(tags) + 1):
            if at < len(tags) and tags[at] == tags[start]:
                continue
            run = {name: column[start:at] for name, column in columns.items()}
            if tags[start] == last:
                held = {name: held[name] + column for name, column in run.items()}
            else:
                if held:
                    yield held
                last, held = tags[start], run
            start = at
    if held:
        yield held


def _listed(nodes: DataFrame) -> DataFrame:
    """The nodes of each inverted list that is needed: ``key``, ``members``, ``node``, ``size``, ``values``."""
    entries = nodes.select("node", F.posexplode("sketch").alias("at", "value"))
    common = materialize(entries.groupBy("value").agg(F.count("*").alias("length"))
                         .where(F.col("length") > COMMON).select("value", F.lit(True).alias("common")), "common-values")
    # One bit for each value of a sketch: whether it is common.
    marks = entries.join(common, "value", "left").groupBy("node").agg(
        F.bit_or(F.expr("IF(common, shiftleft(1L, at), 0L)")).alias("marks"))
    rare = F.slice(F.filter("sketch", lambda _, at: F.getbit("marks", at) == 0), 1, RARE_KEYS)
    keys = F.when(F.bit_count("marks") > MOSTLY * F.size("sketch"),
                  F.array_union(rare, F.slice("sketch", 1, COMMON_KEYS))).otherwise(rare)
    entered = materialize(nodes.join(marks, "node").select("node", F.explode(keys).alias("key")), "inverted-lists")
    # Near copies share most of their values, so many lists hold the same nodes. One is enough.
    same = entered.groupBy("key").agg(
        F.count("*").alias("n"), F.bit_xor(F.xxhash64("node")).alias("x"), F.sum(F.hash("node").cast("long")).alias("s"))
    needed = same.where("n > 1").groupBy("n", "x", "s").agg(F.min("key").alias("key")).select("key", F.col("n").alias("members"))
    return entered.join(needed, "key").join(nodes, "node").select(
        "key", "members", "node", F.col("n_shingles").alias("size"), F.col("sketch").alias("values"))


def near_copy_groups(docs: DataFrame, percent: int = 75, words: int = 5,
                     id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document's ``n_shingles``, ``component_id`` (the smallest id that links lead to)
    and ``kept`` (whether that is its own).

    Words are runs without ASCII white space, with A-Z in lower case. A text without words,
    or NULL, has no shingles and is linked with nothing. Rows that repeat share a group; a
    NULL id counts as larger than all others.
    """
    sketched = materialize(sketches(docs, words, id_col, text_col), "sketches")
    nodes = materialize(sketched.where("n_shingles > 0").groupBy("node").agg(
        F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"), F.first("sketch").alias("sketch")),
        "distinct-sketches")
    clusters = connected_components(_links(_listed(nodes), _estimated(percent), SKETCH_BLOCK))

    # The full sets of the clustered nodes, each from one document that has it.
    sources = clusters.join(clusters.groupBy("least").agg(F.count("*").alias("members")), "least") \
        .join(nodes.select("node", F.col("doc_id").alias("source")), "node")
    texts = id_and_text(docs, id_col, text_col).join(sources, F.col("doc_id").eqNullSafe(F.col("source")))

    def full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingles = Shingler(words)
        for whole in batches:
            for batch in slices(whole, most=4 << 20):
                rows = []
                for key, members, node, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                    own = shingles(text)
                    # Other rows may have the same id.
                    if hashlib.blake2b(own.tobytes(), digest_size=16).digest() == node:
                        rows.append((key, members, node, len(own), own.view("i8")))
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
                        zip(*rows, strict=True), (pa.binary(), pa.int64(), pa.binary(), pa.int64(), pa.list_(pa.int64())), strict=True)],
                        ["key", "members", "node", "size", "values"])

    sets = texts.select("least", "members", "node", "text").mapInArrow(
        full_sets, "key binary, members long, node binary, size long, values array<long>")
    groups = connected_components(_links(sets, _exact(percent), SET_BLOCK))

    grouped = sketched.drop("sketch").join(groups, "node", "left").withColumn("group", F.coalesce("least", "node"))
    least = grouped.where("group IS NOT NULL").groupBy("group").agg(F.min("doc_id").alias("component_id"))
    return grouped.join(least, "group", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")) \
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
