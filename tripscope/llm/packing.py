"""Packing tokenised documents into training sequences of a fixed length."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripscope.llm.arrow import id_and_text, int_lists, slices
from tripscope.llm.word_tokens import WordTokenizer, vocabulary_file
from tripscope.session import materialize

#: Tokens that are packed together in one task. Best fit over tens of thousands of pieces
#: leaves next to no room, so splitting the collection costs under one sequence a group.
GROUP_TOKENS = 32 << 20


class OpenSequences:
    """Open sequences by remaining room, under a segment tree that finds the tightest fit.

    A node of the tree says whether any sequence has a room within the node's range, so
    the least sufficient room is found by one walk up and one walk down.
    """

    def __init__(self, length: int):
        self._leaves = 1 << length.bit_length()
        self._held = bytearray(2 * self._leaves)
        self._by_room: list[list[int]] = [[] for _ in range(length + 1)]

    def add(self, room: int, sequence: int) -> None:
        self._by_room[room].append(sequence)
        node = room + self._leaves
        while node and not self._held[node]:
            self._held[node] = 1
            node >>= 1

    def take(self, need: int) -> tuple[int, int] | None:
        """Remove and return (room, sequence) with the least room of at least ``need``."""
        node = need + self._leaves
        while not self._held[node]:
            while node & 1:  # all of a right child's range is passed
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self._leaves:
            node = 2 * node if self._held[2 * node] else 2 * node + 1
        room = node - self._leaves
        sequence = self._by_room[room].pop()
        while node and not (self._by_room[room] if node >= self._leaves
                            else self._held[2 * node] or self._held[2 * node + 1]):
            self._held[node] = 0
            node >>= 1
        return room, sequence


def best_fit_decreasing(lengths: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece, longest pieces placed first, each into
    the fullest sequence that still has room."""
    sequences, offsets = np.zeros(len(lengths), "i8"), np.zeros(len(lengths), "i8")
    rooms, opened = OpenSequences(size), 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        need = int(lengths[i])
        found = rooms.take(need)
        if found is None:
            found, opened = (size, opened), opened + 1
        room, sequences[i] = found
        offsets[i] = size - room
        if room > need:
            rooms.add(room - need, int(sequences[i]))
    return sequences, offsets


def cut_documents(docs: DataFrame, size: int = 2048, tokenizer_dir: str | None = None, end_id: int = 0,
                  keep_ids: bool = False, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token ids of each document with ``end_id`` behind them, cut every ``size`` ids.

    One row a piece: ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32`` and, if
    ``keep_ids``, the ``ids``. An empty or NULL text is one piece that holds the end id.
    """
    vocabulary = vocabulary_file("word_bpe_49k.json", tokenizer_dir)
    end = np.array([end_id], "<u4").tobytes()
    names = ["doc_id", "piece", "start", "length", "ids_crc32", *["ids"] * keep_ids]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = WordTokenizer.load(vocabulary)
        for whole in batches:
            for batch in slices(whole):
                rows, pieces = [], []
                ids = tokenizer.encode(batch.column("text").to_pylist())
                for doc_id, own in zip(batch.column("doc_id").to_pylist(), ids, strict=True):
                    own += end
                    for n, at in enumerate(range(0, len(own), 4 * size)):
                        piece = own[at:at + 4 * size]
                        rows.append((doc_id, n, at // 4, len(piece) // 4, zlib.crc32(piece)))
                        if keep_ids:
                            pieces.append(piece)
                columns = [pa.array(c, t) for c, t in zip(
                    zip(*rows, strict=True), ("int64", "int32", "int64", "int64", "int64"), strict=True)]
                yield pa.RecordBatch.from_arrays([*columns, *[int_lists(pieces)] * keep_ids], names)

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * keep_ids
    return id_and_text(docs, id_col, text_col).mapInArrow(cut, schema)


def pack_pieces(pieces: DataFrame, size: int = 2048, group_tokens: int = GROUP_TOKENS) -> DataFrame:
    """Give each piece (``length`` from 1 to ``size``) a ``sequence_id`` and its ``offset`` there.

    Pieces are dealt at random into groups of about ``group_tokens`` tokens, whatever their
    documents, and each group is packed by best-fit decreasing. Other columns are kept.
    """
    numbered = materialize(pieces.withColumn("_row", F.monotonically_increasing_id()), "pieces")
    tokens = numbered.agg(F.sum("length")).first()[0] or 0
    groups = -(-tokens // group_tokens) or 1

    def pack(key: tuple[pa.Scalar], group: pa.Table) -> pa.Table:
        group = group.sort_by("_row")
        sequences, offsets = best_fit_decreasing(group["length"].to_numpy(), size)
        first = int(key[0].as_py()) << 32
        return group.drop_columns(["_row", "_group"]) \
            .append_column("sequence_id", pa.array(first + sequences)).append_column("offset", pa.array(offsets))

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    dealt = numbered.withColumn("_group", F.pmod(F.xxhash64("_row"), F.lit(groups)))
    return dealt.groupBy("_group").applyInArrow(pack, f"{schema}, sequence_id long, offset long")


def join_sequences(packed: DataFrame) -> DataFrame:
    """The training sequences themselves: ``sequence_id`` and its ``ids``, from packed
    pieces that kept their ids. A group holds one sequence, so never over ``size`` ids."""
    ordered = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(F.flatten(F.transform(ordered, lambda p: p["ids"])).alias("ids"))
