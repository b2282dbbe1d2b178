"""Removing long passages that occur more than once in a collection.

A byte goes if it is covered by a string of ``length`` bytes that also starts elsewhere.

1. Each window of ``length`` bytes is represented by the least hash among its grams of
   ``GRAM`` bytes. Equal windows have equal representatives, and neighbouring windows mostly
   share theirs, so a text has one anchor in a hundred bytes or more.
2. Windows whose anchor occurs once in the collection are unique. The stretches of text under
   all other anchors are brought together by anchor, in shards of bounded size.
3. A shard's suffix array tells which of its windows repeat there.
4. An anchor that needs several shards has them merged: every shard looks its windows up in
   the others' sorted ones by binary search.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType

from tripscope.llm.arrow import id_and_text, slices
from tripscope.session import materialize

GRAM = 128
#: Bytes of text in a shard, and of one anchor before it is spread over several shards.
SHARD_BYTES, ANCHOR_BYTES = 1 << 19, 1 << 19
#: Windows of one anchor are cut into stretches of at most so many (periodic texts).
MOST_WINDOWS = 16384
#: Bytes that stand for a word where passages are measured in words.
CODE = 8

_MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93,
                 0xA0761D6478BD642F, 0xE7037ED1A0B428DB, 0x8EBC6AF09C88C6E3, 0x589965CC75374CC3,
                 0x1D8E4E27C47D124F], "u8")


def window_hashes(text: np.ndarray, size: int) -> np.ndarray:
    """A 63-bit hash of each run of ``size`` bytes, put together from runs half as long."""
    have, runs, whole, done = 1, text.astype("u8") + np.uint64(1), None, 0
    for level in range(size.bit_length()):
        if size & have:  # this run is one part of the whole
            part = runs[done:]
            whole = part if whole is None else (whole[:len(part)] ^ (whole[:len(part)] >> np.uint64(31))) * _MIX[level] + part
            done += have
        if 2 * have <= size:
            runs = (runs[:-have] ^ (runs[:-have] >> np.uint64(29))) * _MIX[level] + runs[have:]
            have *= 2
    whole = whole[:len(text) - size + 1]
    whole = (whole ^ (whole >> np.uint64(32))) * _MIX[0]
    return (whole ^ (whole >> np.uint64(29))) >> np.uint64(1)


def _sliding_least(values: np.ndarray, size: int) -> np.ndarray:
    have = 1
    while 2 * have <= size:
        values = np.minimum(values[:-have], values[have:])
        have *= 2
    return np.minimum(values[:len(values) - (size - have)], values[size - have:])


def anchors(text: bytes, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Anchor, first window, number of windows and occurrences (2: more than one) of each
    stretch of windows with the same anchor."""
    if len(text) < length:
        return (np.zeros(0, "i8"),) * 4
    grams = window_hashes(np.frombuffer(text, "u1"), GRAM)
    span = length - GRAM + 1
    least = _sliding_least(grams, span)
    starts = np.concatenate([[0], np.flatnonzero(least[1:] != least[:-1]) + 1])
    ends = np.append(starts[1:], len(least))
    times = np.ones(len(starts), "i8")
    ordered = np.sort(grams)
    if (ordered[1:] == ordered[:-1]).any():  # a text may repeat itself within a stretch
        times = np.array([min(2, np.count_nonzero(grams[a:b + span - 1] == least[a])) for a, b in zip(starts, ends, strict=True)])
        pieces = [np.arange(a, b, MOST_WINDOWS) for a, b in zip(starts, ends, strict=True)]
        times = np.repeat(times, [len(p) for p in pieces])
        ends = np.concatenate([np.append(p[1:], b) for p, b in zip(pieces, ends, strict=True)])
        starts = np.concatenate(pieces)
    return least[starts].astype("i8"), starts, ends - starts, times


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Positions of ``text`` in the order of the suffixes there (Larsson and Sadakane: each
    pass doubles what is compared and sorts only groups that are still tied)."""
    n = len(text)
    bits = np.int64(n.bit_length())
    low = (np.int64(1) << bits) - 1
    padded = np.concatenate([text, np.zeros(4, "u1")]).astype("i8")
    first = padded[:n] << 24 | padded[1:n + 1] << 16 | padded[2:n + 2] << 8 | padded[3:n + 3]
    keys = np.sort(first << bits | np.arange(n))  # a shard is far below 2 GB
    order, values = keys & low, keys >> bits
    new = np.concatenate([[True], values[1:] != values[:-1]])
    rank = np.zeros(n + 1, "i8")  # one more than a suffix's group has before it; 0 behind the end
    rank[order] = np.maximum.accumulate(np.where(new, np.arange(n), 0)) + 1
    have = 4
    while True:
        tied = ~new | ~np.append(new[1:], True)
        places = np.flatnonzero(tied)
        if not len(places):
            break
        members = order[places]
        own, after = rank[members], rank[np.minimum(members + have, n)]
        if 3 * bits <= 63:
            keys = np.sort((own << bits | after) << bits | members)
            members, pair = keys & low, keys >> bits
        else:
            at = np.lexsort((after, own))
            members, pair = members[at], own[at] << bits | after[at]
        order[places] = members
        fresh = np.concatenate([[True], pair[1:] != pair[:-1]])
        new[places] = fresh
        rank[members] = np.maximum.accumulate(np.where(fresh, places, 0)) + 1
        have *= 2
    return order


def long_common_prefixes(text: np.ndarray, order: np.ndarray, length: int) -> np.ndarray:
    """Whether each suffix in ``order`` agrees with the one before it over ``length`` bytes.

    After Kasai: a suffix has at most one byte less in common with its forerunner than the
    suffix one position earlier had. So exact lengths at every 32nd position answer for
    most positions behind them, and only the others are compared themselves.
    """
    n, step = len(text), 32
    padded = np.concatenate([text, np.zeros(length + step + 8, "u1")])
    words = np.ndarray((n + length + step,), "<u8", padded, strides=(1,)).copy()
    before = np.full(n, -1)
    before[order[1:]] = order[:-1]

    def equal(a: np.ndarray, b: np.ndarray, size: int) -> np.ndarray:
        """Which pairs agree over ``size`` bytes; the last word is the likeliest to differ."""
        left = np.flatnonzero((b >= 0) & (np.maximum(a, b) + size <= n))
        for at in [size - 8, *range(0, size - 8, 8)]:
            left = left[words[a[left] + at] == words[b[left] + at]]
        found = np.zeros(len(a), bool)
        found[left] = True
        return found

    sampled = np.arange(0, n, step)
    known = np.zeros(n, bool)
    far = sampled[equal(sampled, before[sampled], length + step)]
    known[np.minimum((far[:, None] + np.arange(step)).ravel(), n - 1)] = True
    rest = np.flatnonzero(~known)
    known[rest] = equal(rest, before[rest], length)
    return known[order]


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple]]:
    """Rows sorted by anchor and part, in runs that hold whole anchors' parts. A run has over
    ``SHARD_BYTES`` only if a single part has."""
    rows, group, size, own = [], [], 0, 0
    for batch in batches:
        for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if group and row[:2] != group[0][:2]:
                rows, size = rows + group, size + own
                group, own = [], 0
            group.append(row)
            own += len(row[-1])
            if rows and size + own > SHARD_BYTES:
                yield rows
                rows, size = [], 0
    if rows or group:
        yield rows + group


def _intervals(texts: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of successive windows: text, first and last."""
    order = np.lexsort((starts, texts))
    texts, starts = texts[order], starts[order]
    new = np.flatnonzero(np.concatenate([[True], (texts[1:] != texts[:-1]) | (starts[1:] > starts[:-1] + 1)]))
    return texts[new], starts[new], starts[np.append(new[1:], len(starts)) - 1]


_FOUND = "anchor long, range int, texts array<long>, firsts array<long>, lasts array<long>, hashes array<long>"


def _found(anchor: int | None, part: int | None, *columns: np.ndarray) -> pa.RecordBatch:
    lists = [pa.array([np.asarray(c, "i8")], pa.list_(pa.int64())) for c in columns]
    return pa.RecordBatch.from_arrays([pa.array([anchor], "int64"), pa.array([part], "int32"), *lists],
                                      ["anchor", "range", "texts", "firsts", "lasts", "hashes"])


def _repeats_in_shards(stretches: DataFrame, length: int) -> DataFrame:
    """Windows that repeat within a shard (``anchor`` NULL), and for anchors that are spread
    over several, their other windows by range of hashes."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _shards(batches):
            anchor, _, parts, text, start, windows, data = zip(*rows, strict=True)
            joined = np.frombuffer(b"".join(data), "u1")
            begins = np.cumsum([0, *[len(d) for d in data[:-1]]])
            windows = np.array(windows)
            row = np.repeat(np.arange(len(rows)), windows)
            within = np.arange(len(row)) - np.repeat(np.cumsum(windows) - windows, windows)
            place = begins[row] + within
            owned = np.full(len(joined), -1)
            owned[place] = np.arange(len(place))
            order = suffix_array(joined)
            same = long_common_prefixes(joined, order, length)
            group = np.cumsum(~same)[owned[order] >= 0]
            member = owned[order][owned[order] >= 0]
            repeats = np.bincount(group)[group] > 1
            texts, firsts = np.array(text)[row], np.array(start)[row] + within
            hit = member[repeats]
            if len(hit):
                yield _found(None, None, *_intervals(texts[hit], firsts[hit]), np.zeros(0))
            spread = np.array(parts)[row] > 1
            if spread.any():
                # One window of each kind; those that repeat here are only there to be found.
                kinds = np.concatenate([[True], group[1:] != group[:-1]])
                chosen, done = member[kinds], repeats[kinds]
                chosen, done = chosen[spread[chosen]], done[spread[chosen]]
                hashes = window_hashes(joined, length)[place[chosen]].astype("i8")
                anchors_of, ranges = np.array(anchor)[row][chosen], np.array(parts)[row][chosen]
                to = hashes % ranges
                for a, r in sorted(set(zip(anchors_of.tolist(), to.tolist(), strict=True))):
                    own = np.flatnonzero((anchors_of == a) & (to == r))
                    own = own[np.argsort(hashes[own])]
                    yield _found(a, r, np.where(done[own], -1, texts[chosen[own]]), firsts[chosen[own]],
                                 firsts[chosen[own]], hashes[own])

    return stretches.mapInArrow(search, _FOUND)


def _merge_shards(found: DataFrame) -> DataFrame:
    """Windows that occur in more than one shard of their anchor."""

    def merge(key: tuple, shards: pa.Table) -> pa.Table:
        lists = [np.asarray(h) for h in shards["hashes"].to_pylist()]
        pool = np.sort(np.concatenate(lists))
        texts, firsts = [], []
        for hashes, text, first in zip(lists, shards["texts"].to_pylist(), shards["firsts"].to_pylist(), strict=True):
            times = np.searchsorted(pool, hashes, "right") - np.searchsorted(pool, hashes, "left")
            hit = (times > 1) & (np.asarray(text) >= 0)
            texts.append(np.asarray(text)[hit])
            firsts.append(np.asarray(first)[hit])
        texts, firsts = np.concatenate(texts), np.concatenate(firsts)
        runs = _intervals(texts, firsts) if len(texts) else (texts,) * 3
        return pa.table({name: pa.array(column, "int64") for name, column in zip(("text", "first", "last"), runs, strict=True)})

    return found.where("anchor IS NOT NULL").groupBy("anchor", "range").applyInArrow(merge, "text long, first long, last long")


def document_digests(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``n_bytes`` and the SHA-256 of each whole text."""
    return id_and_text(docs, id_col, text_col).select(
        "doc_id", F.octet_length("text").cast("long").alias("n_bytes"), F.sha2("text", 256).alias("text_sha256"))


def cut_texts(docs: DataFrame, length: int = 400, id_col: str = "doc_id", text_col: str = "text",
              bounds: bool = False, words: bool = False) -> DataFrame:
    """Every distinct text from which something is removed: its ``text_sha256``,
    ``n_removed`` bytes in ``n_spans`` runs, and ``rest``, the bytes that stay.

    Matches never cross texts; overlapping ones count, and all are judged on the input.
    NULL and texts under ``length`` bytes stay as they are. Nothing of a text that occurs
    on several rows stays. With ``bounds``, ``rest`` has the start and end of each removed run
    as 64-bit integers instead; it is empty for a text that occurs on several rows.
    With ``words``, texts are first turned into the codes of their words.
    """
    def find_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = WordCodes() if words else bytes
        for whole in batches:
            for batch in slices(whole, most=4 << 20):
                texts = [codes(t) for t in batch.column("text").to_pylist()]
                found = list(zip(*(anchors(t, length) for t in texts), strict=True))
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id"), pa.array([hashlib.sha256(t).hexdigest() for t in texts]),
                    pa.array([len(t) for t in texts], "int64"), *[pa.array(list(c), pa.list_(pa.int64())) for c in found]],
                    ["doc_id", "text_sha256", "n_bytes", "anchors", "starts", "windows", "times"])

    given = id_and_text(docs, id_col, text_col)
    own = (given.mapInArrow(_as_codes, "doc_id long, text binary") if words else given).where(F.octet_length("text") >= length)
    # Codes are made in the worker that looks for anchors, so that no task needs two of them.
    anchored = (given if words else own).mapInArrow(find_anchors, "doc_id long, text_sha256 string, n_bytes long, anchors array<long>, "
                                            "starts array<long>, windows array<long>, times array<long>") \
        .where(F.col("n_bytes") >= length)
    texts = materialize(anchored.groupBy("text_sha256").agg(
        F.count("*").alias("copies"), F.min("doc_id").alias("source"), F.first("n_bytes").alias("n_bytes"),
        F.first(F.arrays_zip("anchors", "starts", "windows", "times")).alias("stretches"))
        .withColumn("text_no", F.monotonically_increasing_id()), "anchored-texts")

    stretches = texts.select("text_no", F.inline("stretches"))
    repeated = stretches.groupBy("anchors").agg(
        F.sum("times").alias("n"), F.ceil(F.sum(F.col("windows") + length) / ANCHOR_BYTES).cast("int").alias("parts")) \
        .where("n > 1").drop("n")
    needed = stretches.join(repeated, "anchors").groupBy("text_no").agg(
        F.collect_list(F.struct("anchors", "parts", "starts", "windows")).alias("needed"))
    sources = texts.select("text_no", "text_sha256", "source", "copies").join(needed, "text_no")
    involved = materialize(own.join(
        sources, F.col("doc_id").eqNullSafe(F.col("source")) & (F.sha2("text", 256) == F.col("text_sha256")))
        .select("text_no", "text_sha256", "copies", "text", "needed"), "texts-with-repeats")

    cut = involved.select("text_no", "text", F.inline("needed")).select(
        F.col("anchors").alias("anchor"), F.pmod(F.xxhash64("text_no", "starts"), "parts").cast("int").alias("part"), "parts",
        "text_no", "starts", "windows", F.expr(f"substring(text, int(starts) + 1, int(windows) + {length - 1})").alias("data"))
    found = materialize(_repeats_in_shards(
        cut.repartition("anchor", "part").sortWithinPartitions("anchor", "part"), length), "repeated-windows")
    windows = found.where("anchor IS NULL").select(F.inline(F.arrays_zip("texts", "firsts", "lasts"))) \
        .toDF("text", "first", "last").union(_merge_shards(found))
    spans = windows.groupBy(F.col("text").alias("text_no")).agg(F.sort_array(F.collect_list(F.struct("first", "last"))).alias("spans"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for sha, text, runs in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                rest, removed, count, end, edges = [], 0, 0, 0, []
                for run in runs:
                    first, last = run["first"], run["last"] + length
                    if first > end or not count:
                        rest.append(text[end:first])
                        edges += [end, first] if count else [first]
                        count += 1
                        end = first
                    removed += max(0, last - end)
                    end = max(end, last)
                rows.append((sha, removed, count, np.array([*edges, end], "<i8").tobytes() if bounds else b"".join([*rest, text[end:]])))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
                zip(*rows, strict=True), ("string", "int64", "int64", "binary"), strict=True)],
                ["text_sha256", "n_removed", "n_spans", "rest"])

    partly = involved.where("copies = 1").join(spans, "text_no").select("text_sha256", "text", "spans") \
        .mapInArrow(remove, "text_sha256 string, n_removed long, n_spans long, rest binary")
    return partly.union(texts.where("copies > 1").select(
        "text_sha256", "n_bytes", F.lit(1).cast("long"), F.lit(b"")))


def remove_repeats(docs: DataFrame, length: int = 400, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """``docs`` without repeated passages; rows of which nothing but white space is left go.
    A character that a passage's end cuts through goes as well."""
    cut = cut_texts(docs, length, id_col, text_col).select(F.col("text_sha256").alias("_cut"), F.col("rest").alias("_rest"))
    whole = docs.withColumn("_sha256", F.sha2(F.coalesce(F.col(text_col).cast("binary"), F.lit(b"")), 256))
    rest = F.regexp_replace(F.make_valid_utf8(F.col("_rest").cast("string")), "�", "")
    text = F.when(F.col("_cut").isNull(), F.col(text_col)).otherwise(rest)
    return whole.join(cut, F.col("_sha256") == F.col("_cut"), "left").withColumn(text_col, text) \
        .where(F.col("_cut").isNull() | F.col(text_col).rlike(r"\S")).select(*docs.columns)


class WordCodes:
    """A text as the hashes of its words, ``CODE`` bytes a word; remembers those of some words."""

    def __init__(self):
        self._known: dict[bytes, bytes] = {}

    def __call__(self, text: bytes) -> bytes:
        words, known = text.split(), self._known
        if len(known) > 100_000:
            known.clear()
        for word in set(words).difference(known):
            known[word] = hashlib.blake2b(word, digest_size=CODE).digest()
        return b"".join(map(known.__getitem__, words))


def _as_codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    codes = WordCodes()
    for whole in batches:
        for batch in slices(whole, most=4 << 20):
            coded = pa.array([codes(text.as_py()) for text in batch.column("text")], "binary")
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), coded], ["doc_id", "text"])


@F.arrow_udf(StringType())
def _codes_sha256(texts: pa.Array) -> pa.Array:
    codes = WordCodes()
    return pa.array([hashlib.sha256(codes(text.as_py())).hexdigest() for text in texts], "string")


@F.arrow_udf(BinaryType())
def _without_words(texts: pa.Array, bounds: pa.Array) -> pa.Array:
    """Texts without the runs of words whose codes lie within ``bounds`` (NULL: nothing to do)."""
    rests = []
    for text, edges in zip(texts, bounds.to_pylist(), strict=True):
        if not edges:
            rests.append(edges)
            continue
        text = text.as_py()
        starts = [word.start() for word in re.finditer(rb"\S+", text)] + [len(text)]
        parts, end = [], 0
        # Next to a run, single bytes of other words' codes may be equal by chance.
        for first, last in np.frombuffer(edges, "<i8").reshape(-1, 2).tolist():
            parts.append(text[end:starts[-(-first // CODE)]])
            end = starts[last // CODE]
        rests.append(b"".join([*parts, text[end:]]))
    return pa.array(rests, "binary")


def remove_repeated_words(docs: DataFrame, words: int, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """``docs`` without passages of ``words`` words or more that occur more than once, however
    many bytes they have; rows of which nothing but white space is left go. Words are runs
    without ASCII white space."""
    cut = cut_texts(docs, CODE * words, id_col, text_col, bounds=True, words=True).select(F.col("text_sha256").alias("_cut"), F.col("rest").alias("_bounds"))
    text = F.coalesce(F.col(text_col).cast("binary"), F.lit(b""))
    whole = docs.withColumn("_sha256", _codes_sha256(text))
    # A task needs a Python worker for each function in it. The merge join keeps the two apart, and
    # Spark would call the second once more for the filter if it were free to repeat it.
    without = _without_words.asNondeterministic()
    return whole.join(cut.hint("merge"), F.col("_sha256") == F.col("_cut"), "left") \
        .withColumn("_rest", without(text, "_bounds").cast("string")) \
        .withColumn(text_col, F.when(F.col("_cut").isNull(), F.col(text_col)).otherwise(F.col("_rest"))) \
        .where(F.col("_cut").isNull() | F.col(text_col).rlike(r"\S")).select(*docs.columns)
