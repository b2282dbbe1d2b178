"""Looking words up gives the ids of the vocabulary, also when the table of words is full."""

from __future__ import annotations

import os
from array import array

import pytest

from tripscope.llm import word_tokens

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")


@pytest.fixture
def tokenizer():
    return word_tokens.WordTokenizer(word_tokens.vocabulary_file("word_bpe_49k.json"))


def test_words_in_use_are_encoded_once(tokenizer, monkeypatch):
    monkeypatch.setattr(word_tokens, "KEPT_WORDS", 8)
    encode, seen = tokenizer._ids, []
    monkeypatch.setattr(tokenizer, "_ids", lambda stem: seen.append(stem) or encode(stem))
    for n in range(60):
        tokenizer.encode([f"river boat {'x' * (n + 1)}".encode()])
    assert seen.count(b"river") == seen.count(b"boat") == 1


def test_ids_equal_those_of_whole_texts(tokenizer):
    # Made up for the test.
    texts = ["É. È!! ÀÉ, ÿ. ß; µ. ª, º! ×. ÷, a×. İ. Σας. é́, it's IT'S. 12., ½. x²., a..b.. (ö).", "",
             "<|endoftext|>É A<|ENDOFTEXT|> River, RIVER. river;;", "\x85 \xa0a\xa0b 湖, 湖。 ”."]
    want = [array("I", tokenizer._tokenizer.encode(t, add_special_tokens=False).ids).tobytes() for t in texts]
    assert tokenizer.encode([t.encode() for t in texts]) == want
    assert tokenizer.encode([t.encode() for t in texts]) == want
