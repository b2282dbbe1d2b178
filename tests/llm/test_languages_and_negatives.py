"""Language identification and hard negatives against held-out texts and plain versions."""

from __future__ import annotations

import random

import numpy as np
import pytest

from tripscope.llm import languages, negatives


def test_languages_of_new_texts(spark):
    # Made-up words, from other syllables in each language.
    chance = random.Random(1)
    syllables = {"aa": ["ba", "lo", "mi", "re"], "bb": ["kru", "sch", "öt", "ag"], "cc": ["ба", "ло", "ми", "ре"]}

    def text(lang, n):
        return " ".join("".join(chance.choices(syllables[lang], k=3)) for _ in range(n))
    known = [(n, text(lang, 30), lang) for n, lang in enumerate(list(syllables) * 20)]
    known += [(None, None, "aa"), (None, "no code", None), (None, "", "bb"), (None, "17 !", "dd")]
    learned = languages.learn_languages(spark.createDataFrame(known, "doc_id long, text string, lang string"))
    assert sorted(learned) == ["aa", "bb", "cc"]
    new = [(n, text(lang, 5).upper(), lang) for n, lang in enumerate(list(syllables) * 30)]
    odd = [(900, None, "und"), (901, "", "und"), (902, " 12, 3!\n", "und"), (902, " 12, 3!\n", "und"), (None, "bб" * 200_000, None)]
    got = languages.identify_languages(spark.createDataFrame(new + odd, "doc_id long, text string, score string"), learned).collect()
    want = {r[0]: r[2] for r in new + odd}
    assert len(got) == len(new + odd) and all(r.lang_pred == want[r.doc_id] for r in got if r.doc_id is not None)
    assert all(0 <= r.score <= 1 and (r.lang_pred != "und" or r.score == 0) for r in got)
    nothing = languages.learn_languages(spark.createDataFrame([], "text string, lang string"))
    assert [r.lang_pred for r in languages.identify_languages(spark.createDataFrame([(1, "word")], "doc_id long, text string"), nothing).collect()] == ["und"]


@pytest.mark.parametrize("shape", [(1, 1, 1), (33, 64, 35), (130, 67, 257), (256, 64, 1024), (0, 64, 5)])
def test_strassen_is_exact(shape):
    random = np.random.default_rng(2)
    a, b = random.integers(-2**40, 2**40, shape[:2]), random.integers(-2**14, 2**14, shape[1:])
    assert (negatives.strassen(a, b) == a @ b).all()


def plain_negatives(rows, anchors, positives=5, negatives=10, window=(30, 90)):
    found = []
    for a, label, vector in anchors:
        scored = sorted((-sum(x * y for x, y in zip(vector, v, strict=False)), i, kind) for i, kind, v in rows if i != a)
        for score, p, kind in [s for s in scored if s[2] == label][:positives]:
            fit = [s for s in scored if s[2] != label and -window[0] * score <= -100 * s[0] <= -window[1] * score]
            found += [(a, p, n + 1, i, -score, -s) for n, (s, i, _) in enumerate(fit[:negatives])]
    return sorted(found)


def test_hard_negatives_equal_a_full_search(spark, monkeypatch):
    monkeypatch.setattr(negatives, "NUMBERS", 200)  # several parts
    monkeypatch.setattr(negatives, "TILE", 64)
    random = np.random.default_rng(4)
    # Small numbers, so that there are many ties.
    rows = [(i, int(random.integers(0, 4)), random.integers(-3, 4, 8 if i % 9 else 5).tolist()) for i in range(700)]
    odd = [(None, 1, [1] * 8), (801, None, [1] * 8), (800, 1, None), (900, 1, [1, None]), (1000, 2, [])]
    table = spark.createDataFrame(rows + odd + rows[:50], "id long, label int, vector array<long>").selectExpr("*", "id AS rank")
    got = negatives.hard_negatives(table, table.where("id % 20 = 0"))
    assert sorted(map(tuple, got.collect())) == plain_negatives(rows, [r for r in rows if r[0] % 20 == 0])
    assert negatives.hard_negatives(table, table.where("id = -1")).count() == 0
    assert negatives.hard_negatives(table.where("id = 0"), table.where("id = 0")).count() == 0
