"""Operators on texts against plain versions of what they compute, on small odd rows."""

from __future__ import annotations

import hashlib
import os
import random
import sys
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from tokenizers import Tokenizer

from tripscope.llm import byte_bpe, near_copies, packing, quality, repeats, token_files

FOLDER = os.environ.get("TOKENIZER_DIR", "")
pytestmark = pytest.mark.skipif(not FOLDER, reason="TOKENIZER_DIR is not set")
SCHEMA = "doc_id long, text string, least string, node int"


def _text(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdeilnorst", k=rng.randint(2, 8))) for _ in range(words))


@pytest.fixture(scope="module")
def rows():
    """Texts made up for the tests: copies, near copies, shared passages, repeats and oddities."""
    base, passage = _text(1, 300), _text(2, 120)
    words = base.split()
    near = " ".join([*words[:150], "changed", *words[151:]])
    texts = [base, base, near, " ".join(words[:200] + _text(3, 200).split()), None, "", " \n\t ", "One two", "one TWO",
             _text(4, 90) + " " + passage, passage + " " + _text(5, 90), "ab" * 900, "ünï 中文 😀  <|endoftext|>\r\n it's",
             _text(6, 4000), "é" * 450 + "x", "é" * 450 + "y"]
    return [*enumerate(texts), (3, "a repeated id"), (None, base), (0, base)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame([(i, t, "clash", 1) for i, t in rows], SCHEMA)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def _same(got, want) -> bool:
    return Counter(map(tuple, got)) == Counter(want)


def test_byte_bpe_equals_library(docs, rows, none):
    ranks = byte_bpe.read_ranks(os.path.join(FOLDER, "byte_bpe_50k.tiktoken"))
    own = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    got = byte_bpe.decode_documents(byte_bpe.encode_documents(docs)).collect()
    assert _same([(r.doc_id, tuple(r.ids), r.text) for r in got],
                 [(i, tuple(own.encode_ordinary(t or "")), t or "") for i, t in rows])
    assert byte_bpe.decode_documents(byte_bpe.encode_documents(none)).count() == 0
    bpe, rng = byte_bpe.ByteBpe(ranks), random.Random(5)
    for _ in range(3000):
        text = "".join(rng.choices(["a", "the", " ", "  ", "\n", "é", "中", "😀", "'s", "12", "!!", "\t", " ing"], k=9))
        assert np.frombuffer(bpe.encode(text), "<i4").tolist() == own.encode_ordinary(text)


def test_byte_bpe_does_little_for_each_new_word():
    ranks = byte_bpe.read_ranks(os.path.join(FOLDER, "byte_bpe_50k.tiktoken"))
    bpe, rng = byte_bpe.ByteBpe(ranks), random.Random(7)
    # Words made up for this test, so that hardly any comes twice.
    text = " ".join("".join(rng.choices(["th", "er", "on", "an", "re", "ea", "nd", "ing", "st", "ly"], k=5)) for _ in range(20_000))
    calls = Counter()
    sys.setprofile(lambda frame, event, _: calls.update([event]))
    try:
        ids = bpe.encode(text)
    finally:
        sys.setprofile(None)
    own = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    assert np.frombuffer(ids, "<i4").tolist() == own.encode_ordinary(text)
    assert calls["call"] + calls["c_call"] < 55 * 20_000, calls


def _word_ids(rows, end):
    words = Tokenizer.from_file(os.path.join(FOLDER, "word_bpe_49k.json"))
    return [(i, [*words.encode(t or "", add_special_tokens=False).ids, end]) for i, t in rows]


def test_token_files_hold_all_ids_in_order(spark, docs, rows, none, out_dir):
    token_files.write_token_files(docs, f"{out_dir}/ids")
    got = sorted(token_files.token_positions(token_files.read_token_files(spark, f"{out_dir}/ids")).collect(), key=lambda r: r.start)
    want = _word_ids(rows, 1)
    assert [r.start for r in got] == [sum(r.n_tokens for r in got[:n]) for n in range(len(got))]
    assert [r.doc_id for r in got] == sorted((i for i, _ in rows), key=lambda i: (i is not None, i or 0))
    assert _same([(r.doc_id, r.n_tokens, r.ids_crc32) for r in got],
                 [(i, len(x), zlib.crc32(np.array(x, "<u4").tobytes())) for i, x in want])
    token_files.write_token_files(none, f"{out_dir}/none")
    assert token_files.token_positions(token_files.read_token_files(spark, f"{out_dir}/none")).count() == 0


def test_packing_fills_sequences_without_gaps(docs, rows, none):
    packed = packing.pack_pieces(packing.cut_documents(docs, keep_ids=True)).cache()
    sequences = {}
    for r in packed.collect():
        assert len(r.ids) == r.length and r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes())
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for pieces in sequences.values():
        pieces.sort()
        assert [o for o, _ in pieces] == [sum(n for _, n in pieces[:k]) for k in range(len(pieces))]
        assert sum(n for _, n in pieces) <= 2048
    total = sum(len(x) for _, x in _word_ids(rows, 0))
    assert packed.groupBy().sum("length").first()[0] == total and len(sequences) <= total // 2048 + 2
    assert sum(len(r.ids) for r in packing.join_sequences(packed).collect()) == total
    assert packing.pack_pieces(packing.cut_documents(none)).count() == 0


def test_tightest_sequence_is_found():
    rng, rooms, plain = random.Random(3), packing.OpenSequences(64), []
    for n in range(2000):
        if rng.random() < 0.5:
            room = rng.randint(0, 64)
            rooms.add(room, n)
            plain.append(room)
        else:
            need = rng.randint(1, 64)
            best = min((r for r in plain if r >= need), default=None)
            found = rooms.take(need)
            assert (found and found[0]) == best
            if best is not None:
                plain.remove(best)


def test_near_copies_equal_all_pairs(docs, rows, none):
    sets = []
    for _, text in rows:
        words = (text or "").encode().lower().split()
        sets.append({tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            both = len(sets[a] & sets[b])
            if both and 100 * both >= 75 * len(sets[a] | sets[b]):
                group = [group[a] if g == group[b] else g for g in group]
    least = {g: min((i for (i, _), h in zip(rows, group, strict=True) if h == g and i is not None), default=None) for g in group}
    want = [(i, len(s), least[g], i == least[g]) for (i, _), s, g in zip(rows, sets, group, strict=True)]
    assert _same(near_copies.near_copy_groups(docs).collect(), want)
    assert near_copies.near_copy_groups(none).count() == 0


def test_large_group_of_near_copies_is_one_group(spark):
    words = _text(8, 200).split()
    texts = [" ".join([*words[:n % 190], f"edit{n}", *words[n % 190 + 1:]]) for n in range(1500)]
    got = near_copies.near_copy_groups(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert {r.component_id for r in got.collect()} == {0}


@pytest.mark.parametrize("anchor_bytes", [repeats.ANCHOR_BYTES, 1500])
def test_repeats_equal_counted_windows(docs, rows, none, monkeypatch, anchor_bytes):
    monkeypatch.setattr(repeats, "ANCHOR_BYTES", anchor_bytes)  # small: anchors spread over shards
    data = [(t or "").encode() for _, t in rows]
    counts = Counter(d[k:k + 400] for d in data for k in range(len(d) - 399))
    want = {}
    for text in data:
        covered = np.zeros(len(text), bool)
        for k in range(len(text) - 399):
            if counts[text[k:k + 400]] > 1:
                covered[k:k + 400] = True
        if covered.any():
            runs = int(covered[0]) + int((covered[1:] & ~covered[:-1]).sum())
            want[hashlib.sha256(text).hexdigest()] = (int(covered.sum()), runs, np.frombuffer(text, "u1")[~covered].tobytes())
    got = repeats.cut_texts(docs).collect()
    assert {r.text_sha256: (r.n_removed, r.n_spans, bytes(r.rest)) for r in got} == want and len(got) == len(want)
    assert repeats.cut_texts(none).count() == 0 and repeats.remove_repeats(none).columns == none.columns


def test_suffix_array_is_sorted():
    text = np.frombuffer(b"abracadabra" * 7 + b"banana" + b"\0\0\0\xff", "u1")
    order = repeats.suffix_array(text)
    assert order.tolist() == sorted(range(len(text)), key=lambda k: text[k:].tobytes())


def test_quality_on_held_out_documents(spark, none):
    """Bad texts are made up here: shouted words and strings of symbols."""
    texts = [(n, _text(n, 80) if n % 3 else " ".join(w.upper() + "!!" for w in _text(n, 80).split())) for n in range(600)]
    docs = spark.createDataFrame([*texts, (600, None), (601, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(n, int(n % 3 > 0)) for n in range(600)], "doc_id long, quality int")
    got = {r.doc_id: r for r in quality.score_documents(docs, quality.fit(docs, labels)).collect()}
    held = [r for r in got.values() if r.held_out and r.doc_id < 600]
    assert len(got) == 602 and len(held) > 60 and all(0 <= r.score <= 1 for r in got.values())
    assert all(r.held_out == (zlib.crc32(str(n).encode()) % 5 == 0) for n, r in got.items())
    assert np.mean([r.predicted == int(r.doc_id % 3 > 0) for r in held]) > 0.95
    unlabelled = quality.fit(docs, labels.where("false"))
    assert quality.score_documents(none, unlabelled).count() == 0


def test_shards_stay_small():
    half = repeats.SHARD_BYTES // 2
    sizes = [(1, 0, half - 9), (1, 0, half - 9), (2, 0, 20), (2, 1, half), (3, 0, 3 * half), (4, 0, half), (5, 0, 5)]
    rows = [(anchor, part, bytes(size)) for anchor, part, size in sizes]
    batches = [pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*some, strict=True)], ["anchor", "part", "data"])
               for some in (rows[:1], rows[1:5], rows[5:])]
    assert list(repeats._shards(iter(batches))) == [rows[:2], rows[2:4], rows[4:5], rows[5:]]
