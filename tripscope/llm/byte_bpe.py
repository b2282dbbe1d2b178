"""Byte-level BPE: encoding texts to token ids and decoding them again.

Two tokens may stand side by side only if BPE would not merge across them, and the
encoding of a text is the one sequence of tokens in which all neighbours may. So a text is
read from left to right, the longest token first, and a token gives way to a shorter one
where it doesn't fit. No place is tried again once nothing goes on from it, so the work
grows with the length of the text, however long it is without a space.
"""

from __future__ import annotations

import base64
import codecs
import re
import struct
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripscope.llm.arrow import id_and_text, int_lists, list_rows, slices
from tripscope.llm.word_tokens import vocabulary_file

#: Where texts are split before any merge, as the rank files expect.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Words and pieces of text a worker keeps; a table that is full starts anew.
KEPT = 300_000


def read_ranks(path: str) -> dict[bytes, int]:
    """Token ids by bytes from a rank file: a base64 token and its id on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


class Merges:
    """The merges behind a rank file, and the encoding of single pieces of text by them."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        # Tokens are numbered in the order in which BPE makes them: bytes first, then by rank.
        self._made = sorted(ranks, key=lambda token: (len(token) > 1, ranks[token]))
        self._numbers = {token: number for number, token in enumerate(self._made)}
        self._ids = [ranks[token] for token in self._made]
        self._lengths = [len(token) for token in self._made]
        # The two tokens that each one is merged from; a byte stands for itself.
        self._left, self._right = list(range(len(ranks))), list(range(len(ranks)))
        # The next shorter token that a token begins with, and how long those with the same first four bytes get.
        self._shorter: list[int | None] = [None] * len(ranks)
        self._reach: dict[bytes, int] = {}
        self._usable: dict[bytes, int] = {}
        # Answers that come up again: the longest token at four bytes, and which neighbours fit.
        self._longest: dict[bytes, int] = {}
        self._fitting: dict[int, bool] = {}
        for number, token in enumerate(self._made):
            if len(token) == 1 or self._split(number, token):
                self._usable[token] = number
                if len(token) > 4:
                    self._reach[token[:4]] = max(self._reach.get(token[:4], 0), len(token))
        for token, number in self._usable.items():
            self._shorter[number] = next((n for end in range(len(token) - 1, 0, -1)
                                          if (n := self._usable.get(token[:end])) is not None), None)

    def _split(self, number: int, token: bytes) -> bool:
        """Find the last merge that makes ``token``. Some files have tokens that no merge makes;
        they only stand for a piece that equals them."""
        for at in range(len(token) - 1, 0, -1):
            left, right = self._usable.get(token[:at]), self._usable.get(token[at:])
            if left is not None and right is not None and self.fits(left, right, number):
                self._left[number], self._right[number] = left, right
                return True
        return False

    def fits(self, left: int, right: int, before: int | None = None) -> bool:
        """Whether BPE leaves two tokens as they are when they stand side by side, at least
        ``before`` that token is made. Their own merges are undone from the last one on: at no time may the
        tokens that meet between them have been due to merge."""
        made, numbers = self._made, self._numbers
        limit = len(made) if before is None else before
        while True:
            if numbers.get(made[left] + made[right], limit) < limit:
                return False
            if left > right:
                limit, left = left, self._right[left]
                if left == limit:
                    limit, right = right + 1, self._left[right]
                    if right + 1 == limit:
                        return True
            else:
                limit, right = right + 1, self._left[right]
                if right + 1 == limit:
                    limit, left = left, self._right[left]
                    if left == limit:
                        return True

    def encode(self, piece: bytes) -> list[int]:
        if piece in self.ranks:
            return [self.ranks[piece]]
        if max(len(self._longest), len(self._fitting)) > KEPT:
            self._longest.clear()
            self._fitting.clear()
        lengths, longest, fitting = self._lengths, self._longest, self._fitting
        out: list[int] = []
        ends_nowhere: set[int] = set()
        at, size, last = 0, len(piece), -1
        while at < size:
            token = longest.get(piece[at:at + 4])
            if token is None:
                token = self._longest_at(piece, at)
            while True:
                if token is None:  # nothing goes on from here
                    ends_nowhere.add(at)
                    token = out.pop()
                    at -= lengths[token]
                    last = out[-1] if out else -1
                elif not ends_nowhere or at + lengths[token] not in ends_nowhere:
                    if last < 0:
                        break
                    fits = fitting.get(last << 32 | token)
                    if fits is None:
                        fits = fitting[last << 32 | token] = self.fits(last, token)
                    if fits:
                        break
                token = self._shorter[token]
            out.append(token)
            at += lengths[token]
            last = token
        return [self._ids[token] for token in out]

    def _longest_at(self, piece: bytes, at: int) -> int:
        start = piece[at:at + 4]
        reach = self._reach.get(start, 0)
        for end in range(min(at + max(reach, 4), len(piece)), at, -1):
            token = self._usable.get(piece[at:end])
            if token is not None:
                if not reach:
                    self._longest[start] = token
                return token
        raise ValueError(f"the ranks have no token for byte {piece[at]}")


class ByteBpe:
    """Encoder and decoder for one rank file, kept for the lifetime of a worker."""

    _loaded: dict[str, ByteBpe] = {}
    # A space before a word belongs to the word, so a text may be cut there. After other
    # white space the split pattern has to see the whole run.
    _loose = re.compile(r" (?=\s|\Z)").search

    @classmethod
    def load(cls, path: str) -> ByteBpe:
        if path not in cls._loaded:
            cls._loaded[path] = cls(read_ranks(path))
        return cls._loaded[path]

    def __init__(self, ranks: dict[bytes, int]):
        self.merges = Merges(ranks)
        self._split = regex.compile(SPLIT_PATTERN).findall
        self._words: dict[str, bytes] = {}
        self._pieces: dict[str, bytes] = {}
        self._decoding: dict[bytes, dict[int, tuple[str, bytes]]] = {}

    def encode(self, text: str) -> bytes:
        """Ids of a whole text as little-endian 32-bit integers."""
        if self._loose(text):
            return b"".join([self._piece(p) for p in self._split(text)])
        first, *words = text.split(" ")
        known = self._words
        start = b"".join([self._piece(p) for p in self._split(first)])
        try:
            return start + b"".join(map(known.__getitem__, words))
        except KeyError:
            if len(known) > KEPT:
                known.clear()
            for word in words:
                if word not in known:
                    known[word] = b"".join([self._piece(p) for p in self._split(" " + word)])
            return start + b"".join(map(known.__getitem__, words))

    def _piece(self, piece: str) -> bytes:
        ids = self._pieces.get(piece)
        if ids is None:
            if len(self._pieces) > KEPT:
                self._pieces.clear()
            ids = self._pieces[piece] = self._packed(self.merges.encode(piece.encode()))
        return ids

    @staticmethod
    def _packed(ids: list[int]) -> bytes:
        return struct.pack(f"<{len(ids)}i", *ids)

    def decode(self, ids: Iterable[int]) -> Iterator[str]:
        """The text token by token. A character that isn't complete yet is held back until
        its last byte has come; bytes that can't be UTF-8 give U+FFFD."""
        held = b""
        steps = self._state(held)
        for token in ids:
            if token not in steps:
                reader = codecs.getincrementaldecoder("utf-8")("replace")
                text = reader.decode(held + self.merges.tokens[token])
                steps[token] = text, reader.getstate()[0]
            text, now = steps[token]
            if now != held:
                held, steps = now, self._state(now)
            yield text
        if held:
            yield held.decode("utf-8", "replace")

    def text(self, ids: np.ndarray) -> str:
        return "".join(self.decode(ids.tolist()))

    def _state(self, held: bytes) -> dict[int, tuple[str, bytes]]:
        return self._decoding.setdefault(held, {})


def encode_documents(docs: DataFrame, tokenizer_dir: str | None = None, ranks: str = "byte_bpe_50k.tiktoken",
                     decoded: bool = False, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and the ``ids`` of each whole text; an empty or NULL text has none.
    Rows that repeat, or have no id, give a row each. With ``decoded`` there is also the
    ``text`` that the ids give back, made by the same worker as the ids."""
    path = vocabulary_file(ranks, tokenizer_dir)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = ByteBpe.load(path)
        for whole in batches:
            for batch in slices(whole):
                ids = [bpe.encode(t.decode("utf-8", "replace")) for t in batch.column("text").to_pylist()]
                back = [pa.array([bpe.text(np.frombuffer(x, "<i4")) for x in ids], "string")] if decoded else []
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), int_lists(ids), *back],
                                                 ["doc_id", "ids", *["text"] * decoded])

    return id_and_text(docs, id_col, text_col).mapInArrow(
        encode, "doc_id long, ids array<int>" + ", text string" * decoded)


def decode_documents(encoded: DataFrame, tokenizer_dir: str | None = None, ranks: str = "byte_bpe_50k.tiktoken",
                     ids_col: str = "ids") -> DataFrame:
    """``encoded`` with the ``text`` of its ids; NULL ids give an empty text."""
    path = vocabulary_file(ranks, tokenizer_dir)
    kept = encoded.drop("text")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = ByteBpe.load(path)
        for batch in batches:
            values, offsets = list_rows(batch.column(ids_col))
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                own = offsets[at:at + 257].tolist()
                texts = [bpe.text(values[a:b]) for a, b in zip(own[:-1], own[1:], strict=True)]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, "string")], [*part.schema.names, "text"])

    return kept.mapInArrow(decode, f"{schema}, text string")


def digests(decoded: DataFrame) -> DataFrame:
    """``n_tokens`` and the SHA-256 of the ids, written in decimal, and of the decoded text."""
    ids = F.concat_ws(" ", F.col("ids").cast("array<string>"))
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(ids, 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"))
