"""Most probable cuts against a plain search over all ways to cut."""

from __future__ import annotations

import math
import os
import random
import re

import pandas as pd
import pytest
from tripscope.plans import reviews
from tripscope.plans import text as jobs


def plain_cut(run, words, total, longest):
    """From the end; the longest first word among those whose product is within 1e-9 of the best."""
    best, cuts = [0.0], [[]]
    for at in reversed(range(len(run))):
        ways = []
        for size in range(1, min(longest, len(run) - at) + 1):
            word = run[at:at + size]
            if size == 1 or word in words:
                ways.append((math.log(words.get(word, 1) / total) + best[size - 1], size))
        top = max(ways)[0]
        size = max(s for value, s in ways if value >= top - 1e-9)
        cuts.insert(0, [run[at:at + size], *cuts[size - 1]])
        best.insert(0, top)
    return cuts[0]


def plain_words(text, words, total, longest):
    return [w for run in re.findall("[一-龥]+", text) for w in plain_cut(run, words, total, longest)]


def check(got, texts, words):
    total, longest = sum(words.values()) or 1, max(map(len, words), default=1)
    found = {}
    for text, pos, word in got:
        found.setdefault(text, {})[pos] = word
    want = {t: plain_words(t, words, total, longest) for t in texts}
    assert {t: [own[n] for n in range(len(own))] for t, own in found.items()} == {t: w for t, w in want.items() if w}


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_review_texts(spark, data_root, name):
    folder = os.path.join(data_root, name)
    words = {r.word: r.freq for r in jobs.comment_dictionary(spark, folder).collect()}
    texts = {r.comment for r in reviews.clean_review_rows(spark, folder).select("comment").distinct().collect()}
    check(jobs.dictionary_segmentation(spark, folder).collect(), texts, words)
