"""Token ids by a vocabulary file of the ``tokenizers`` library, fast enough for large tables."""

from __future__ import annotations

import codecs
import os
import re
from array import array

#: Words whose ids a worker keeps, before those not seen again since are let go.
KEPT_WORDS = 400_000

#: Letters that splitting leaves together, and normalising as they are but for their case.
_PLAIN = re.compile("[a-zA-ZÀ-ÖØ-öø-ÿ]+").fullmatch
#: The vocabulary writes bytes as characters: visible Latin-1 ones as themselves, the others
#: in turn from U+0100.
_HIDDEN = [*range(33), *range(127, 161), 173]
_BYTE_CHARACTERS = "".join(chr(0x100 + _HIDDEN.index(b) if b in _HIDDEN else b) for b in range(256))
_END_MARKS = b".,;:!?*$%&#|"


def vocabulary_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class WordTokenizer:
    """Encodes whole texts word by word.

    The vocabulary drops white space before it splits a text, so a text's ids are those
    of its words, one after another. Each word is encoded once and then looked up.
    """

    _loaded: dict[str, WordTokenizer] = {}

    @classmethod
    def load(cls, path: str) -> WordTokenizer:
        """The worker's own copy for ``path``, with the words it has seen so far."""
        if path not in cls._loaded:
            cls._loaded[path] = cls(path)
        return cls._loaded[path]

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer
        self._tokenizer = Tokenizer.from_file(path)
        self._model = self._tokenizer.model
        self._words: dict[bytes, bytes] = {}
        self._older: dict[bytes, bytes] = {}

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """Ids of each UTF-8 text as little-endian unsigned 32-bit integers."""
        out = []
        for text in texts:
            # Letter case doesn't count; special tokens are the one exception.
            words = text.lower().split() if b"<|" not in text else [w if b"<|" in w else w.lower() for w in text.split()]
            try:
                out.append(b"".join(map(self._words.__getitem__, words)))
            except KeyError:
                self._learn(words)
                out.append(b"".join(map(self._words.__getitem__, words)))
        return out

    def _learn(self, words: list[bytes]) -> None:
        if len(self._words) > KEPT_WORDS:
            self._older, self._words = self._words, {}
        known, older = self._words, self._older
        for word in set(words).difference(known):
            ids = older.get(word)
            if ids is None:
                # Marks at the end are tokens apart from the letters before them.
                bare = word.rstrip(_END_MARKS)
                if bare != word and (bare[-1:].isalpha() or _PLAIN(bare.decode("utf-8", "replace")[-1:])):
                    ids = self._ids(bare) + self._ids(word[len(bare):])
                else:
                    ids = self._ids(word)
            known[word] = ids

    def _ids(self, stem: bytes) -> bytes:
        ids = self._words.get(stem) or self._older.get(stem)
        if ids is None:
            if stem.isalpha():
                found = [t.id for t in self._model.tokenize(stem.decode())]
            elif _PLAIN(text := stem.decode("utf-8", "replace")):
                spelled, _ = codecs.charmap_decode(text.lower().encode(), "strict", _BYTE_CHARACTERS)
                found = [t.id for t in self._model.tokenize(spelled)]
            else:
                found = self._tokenizer.encode(text, add_special_tokens=False).ids
            ids = self._words[stem] = array("I", found).tobytes()
        return ids
