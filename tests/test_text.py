"""Text jobs against straightforward Python versions of the same rules, run on
the clean reviews of the sf0.01 tables, plus small hand-built cases."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest

from tripscope.functions import lexicons
from tripscope.operators import text as ops
from tripscope.plans import reviews
from tripscope.plans import text as plan


def is_cjk(ch: str) -> bool:
    return "一" <= ch <= "鿿"


def is_word(ch: str) -> bool:
    return ch.isalnum() or ch == "_"


def py_segment(text, vocab, stop, profile):
    if profile == "star":
        text = "".join(ch if (is_word(ch) or is_cjk(ch)) else " " for ch in text)
    words = {w for w in vocab if len(w) > 1 and all(is_cjk(c) for c in w)}
    longest = max((len(w) for w in words), default=1)
    toks, i, n = [], 0, len(text)
    while i < n:
        ch = text[i]
        if is_cjk(ch):
            for size in range(min(longest, n - i), 1, -1):
                if text[i:i + size] in words:
                    toks.append(text[i:i + size])
                    i += size
                    break
            else:
                toks.append(ch)
                i += 1
        elif is_word(ch):
            j = i
            while j < n and is_word(text[j]) and not is_cjk(text[j]):
                j += 1
            toks.append(text[i:j])
            i = j
        elif ch.isspace():
            i += 1
        else:
            j = i
            while j < n and not (is_word(text[j]) or text[j].isspace() or is_cjk(text[j])):
                j += 1
            toks.append(text[i:j])
            i = j
    return [t for t in toks if len(t) > 1 and t not in stop
            and not (profile == "star" and re.fullmatch(r"\d+", t))]


def half_up(value, places) -> float:
    q = Decimal(1).scaleb(-places)
    return float(Decimal(value).quantize(q, rounding=ROUND_HALF_UP))


def vote(star):
    if star is None:
        return None
    return 1 if star >= 4 else (-1 if star <= 2 else 0)


@pytest.fixture(scope="module")
def clean(spark, sf_dir):
    return [(r["scenic_name"], r["comment_time"], r["star"], r["comment"])
            for r in reviews.clean_review_rows(spark, sf_dir).collect()]


@pytest.fixture(scope="module")
def spots(spark, sf_dir):
    ids = {}
    for r in spark.read.parquet(f"{sf_dir}/scenic_spot.parquet").collect():
        ids[r["scenic_name"]] = max(ids.get(r["scenic_name"], r["scenic_id"]), r["scenic_id"])
    return ids


VOCAB = lexicons.default_vocabulary()


def tokens_of(texts, profile):
    stop = set(lexicons.STOPWORDS)
    return {t: py_segment(t, VOCAB, stop, profile) for t in texts}


def test_segmentation_cases():
    vocab = ["排队时间", "排队", "风景", "KTV"]
    assert py_segment("风景很好,我们 排队时间太长了ok夜景", vocab, {"我们"}, "star") == \
        ["风景", "排队时间", "ok"]


def test_segment_expression_matches_rule(spark):
    # made-up snippets covering mixed scripts, digits, punctuation and spacing
    texts = ["风景很好,我们 排队时间太长了ok夜景", "KTV不错！！２０２４年 abc_12 3", "　好吃 …… 吃",
             "emoji😀真的 好玩 ok!!", "a\tb\nc 12345 x1", "好玩\U00100000\U00100001好玩 \U0010fffd\U0010fffd"]
    vocab = ["排队时间", "排队", "风景", "不错", "好吃", "真的", "好玩"]
    df = spark.createDataFrame([(t,) for t in texts], "comment string")
    for profile in ("star", "occurrence", "review"):
        stop = lexicons.STOPWORDS
        got = {r["comment"]: r["toks"] for r in
               df.select("comment", ops.segment(df["comment"], vocab, stop, profile).alias("toks")).collect()}
        for t in texts:
            assert got[t] == py_segment(t, vocab, set(stop), profile), (profile, t)


@pytest.mark.parametrize("profile", ["star", "occurrence", "review"])
def test_review_tokens(spark, sf_dir, clean, profile):
    want = tokens_of({c for *_, c in clean}, profile)
    got = defaultdict(list)
    for r in plan.review_tokens(spark, sf_dir, profile).collect():
        got[r["comment"]].append((r["pos"], r["word"]))
    for t, toks in want.items():
        assert [w for _, w in sorted(got.get(t, []))] == toks, t
        assert [p for p, _ in sorted(got.get(t, []))] == list(range(len(toks)))


def model_py(clean):
    toks = tokens_of({c for *_, c in clean}, "star")
    pos, neg = Counter(), Counter()
    n_pos = n_neg = 0
    for _, _, star, c in clean:
        v = vote(star)
        if v == 1:
            n_pos += 1
            pos.update(toks[c])
        elif v == -1:
            n_neg += 1
            neg.update(toks[c])
    vocab = set(pos) | set(neg)
    tp, tn, v = sum(pos.values()), sum(neg.values()), len(vocab)
    weights = {w: math.log((pos[w] + 1) / (tp + v)) - math.log((neg[w] + 1) / (tn + v)) for w in vocab}
    return weights, math.log(n_pos / n_neg), pos, neg, n_pos, n_neg, toks


def test_model_fit(spark, sf_dir, clean):
    weights, prior, pos, neg, n_pos, n_neg, _ = model_py(clean)
    rows = plan.sentiment_model_fit(spark, sf_dir).collect()
    got = {r["word"]: r for r in rows}
    assert set(got) == set(weights) | {None}
    for w, weight in weights.items():
        assert got[w]["pos_count"] == pos[w] and got[w]["neg_count"] == neg[w]
        assert abs(got[w]["weight"] - weight) < 1e-9
    assert (got[None]["pos_count"], got[None]["neg_count"]) == (n_pos, n_neg)
    assert abs(got[None]["weight"] - prior) < 1e-12


def test_scoring(spark, sf_dir, clean):
    weights, prior, *_, toks = model_py(clean)
    got = {r["comment"]: r["p"] for r in plan.sentiment_scoring(spark, sf_dir).collect()}
    assert set(got) == set(toks)
    for t, ts in toks.items():
        x = max(-30.0, min(30.0, prior + sum(weights.get(w, 0.0) for w in ts)))
        assert abs(got[t] - 1 / (1 + math.exp(-x))) <= 1e-6


def tags_py(texts, lexicon):
    out = {}
    for t in texts:
        out[t] = sorted({a for a, words in lexicon.items() if any(k in t for k in words)})
    return out


def test_aspect_tagging(spark, sf_dir, clean):
    want = tags_py({c for *_, c in clean}, lexicons.ASPECT_LEXICON)
    got = defaultdict(list)
    for r in plan.aspect_tagging(spark, sf_dir).collect():
        got[r["comment"]].append(r["aspect_name"])
    assert {t: sorted(a) for t, a in got.items()} == {t: a for t, a in want.items() if a}


def test_tag_single_character_keyword(spark):
    df = spark.createDataFrame([("吃",), ("看表演",)], "comment string")
    pairs = [("食", "吃"), ("游", "表演"), ("娱", "表演")]
    got = sorted((r["comment"], r["aspect_name"]) for r in ops.tag_aspects(df, pairs).collect())
    assert got == [("吃", "食"), ("看表演", "娱"), ("看表演", "游")]


def top_k(counter, k, sep):
    if not counter:
        return None
    ranked = sorted(counter.items(), key=lambda kv: (-kv[1], kv[0]))[:k]
    return sep.join(w for w, _ in ranked)


def test_star_profile(spark, sf_dir, clean):
    rated = [r for r in clean if r[2] is not None]
    ids = {n: i + 1 for i, n in enumerate(sorted({r[0] for r in rated}))}
    toks = tokens_of({c for *_, c in rated}, "star")
    freq, votes = Counter(), Counter()
    for name, _, star, c in rated:
        for w in toks[c]:
            freq[(ids[name], w)] += 1
            votes[(ids[name], w)] += vote(star)
    got = {(r["scenic_id"], r["word"]): (r["frequency"], r["sentiment"])
           for r in plan.star_profile_text_job(spark, sf_dir).collect()}
    assert got == {k: (f, (votes[k] > 0) - (votes[k] < 0)) for k, f in freq.items()}

    tags = tags_py({c for *_, c in rated}, lexicons.ASPECT_LEXICON)
    stars, words = defaultdict(list), defaultdict(Counter)
    for name, _, star, c in rated:
        for a in tags[c]:
            stars[(ids[name], a)].append(star)
            words[(ids[name], a)].update(toks[c])
    want = {k: (half_up(Decimal(sum(v)) / len(v), 2), top_k(words[k], 10, ",")) for k, v in stars.items()}
    got = {(r["scenic_id"], r["aspect_name"]): (r["score"], r["keywords"])
           for r in plan.aspect_scores_by_stars(spark, sf_dir).collect()}
    assert got == want


@pytest.fixture(scope="module")
def scores(spark, sf_dir):
    return {r["comment"]: r["p"] for r in plan.sentiment_scoring(spark, sf_dir).collect()}


def test_occurrence_profile(spark, sf_dir, clean, spots, scores):
    rows = [(spots[n], c, Decimal(str(scores.get(c) if scores.get(c) is not None else 0.5)))
            for n, _, _, c in clean if n in spots]
    toks = tokens_of({c for _, c, _ in rows}, "occurrence")
    freq, psum = Counter(), defaultdict(Decimal)
    for sid, c, p in rows:
        for w in toks[c]:
            freq[(sid, w)] += 1
            psum[(sid, w)] += p
    want = {}
    for k, f in freq.items():
        mean = psum[k] / f
        want[k] = (f, 1 if mean > Decimal("0.55") else (-1 if mean < Decimal("0.45") else 0))
    got = {(r["scenic_id"], r["word"]): (r["frequency"], r["sentiment"])
           for r in plan.occurrence_profile_text_job(spark, sf_dir).collect()}
    assert got == want

    tags = tags_py({c for _, c, _ in rows}, lexicons.ASPECT_LEXICON)
    acc, words = defaultdict(list), defaultdict(Counter)
    for sid, c, p in rows:
        if not toks[c]:
            continue
        for a in tags[c]:
            acc[(sid, a)].append(1 + 4 * p)
            words[(sid, a)].update(toks[c])
    want = {k: (half_up(sum(v) / len(v), 2), top_k(words[k], 5, "、")) for k, v in acc.items()}
    got = {(r["scenic_id"], r["aspect_name"]): (r["score"], r["keywords"])
           for r in plan.aspect_scores_one_to_five(spark, sf_dir).collect()}
    assert got == want


def test_review_profile(spark, sf_dir, clean, scores):
    ids = {n: i + 1 for i, n in enumerate(sorted({r[0] for r in clean}))}
    rows = [(ids[n], c, Decimal(str(scores[c]))) for n, _, _, c in clean
            if c.strip() and scores.get(c) is not None]
    toks = tokens_of({c for _, c, _ in rows}, "review")
    freq, docs, psum = Counter(), Counter(), defaultdict(Decimal)
    for sid, c, p in rows:
        for w in toks[c]:
            freq[(sid, w)] += 1
        for w in set(toks[c]):
            docs[(sid, w)] += 1
            psum[(sid, w)] += p
    want = {}
    for k, f in freq.items():
        mean = Decimal(str(half_up(psum[k] / docs[k], 6)))
        want[k] = (f, 1 if mean >= Decimal("0.6") else (-1 if mean <= Decimal("0.4") else 0))
    got_rows = plan.review_profile_text_job(spark, sf_dir).collect()
    assert {(r["scenic_id"], r["word"]): (r["frequency"], r["sentiment"]) for r in got_rows} == want
    ordered = sorted(got_rows, key=lambda r: (r["scenic_id"], -r["frequency"], r["word"]))
    assert [r["id"] for r in ordered] == list(range(1, len(ordered) + 1))

    tags = tags_py({c for _, c, _ in rows}, lexicons.ASPECT_LEXICON)
    acc, words = defaultdict(list), defaultdict(Counter)
    for sid, c, p in rows:
        if not toks[c]:
            continue
        for a in tags[c]:
            acc[(sid, a)].append(p)
            words[(sid, a)].update(toks[c])
    want = {k: (min(5.0, max(0.0, half_up(5 * sum(v) / len(v), 2))), top_k(words[k], 10, "、"))
            for k, v in acc.items()}
    got_rows = plan.aspect_scores_zero_to_five(spark, sf_dir).collect()
    assert {(r["scenic_id"], r["aspect_name"]): (r["score"], r["keywords"]) for r in got_rows} == want
    ordered = sorted(got_rows, key=lambda r: (r["scenic_id"], r["aspect_name"]))
    assert [r["id"] for r in ordered] == list(range(1, len(ordered) + 1))


def test_word_cloud_by_period(spark, sf_dir, clean, spots):
    rows = [(spots[n], t, s, c) for n, t, s, c in clean if n in spots]
    toks = tokens_of({c for *_, c in rows}, "star")
    freq, docs, votes = Counter(), Counter(), Counter()
    for sid, t, s, c in rows:
        for period in ((t.year, t.month), (t.year, None), (None, None)):
            key = (sid, *period)
            for w in toks[c]:
                freq[key + (w,)] += 1
                votes[key + (w,)] += vote(s) or 0
            for w in set(toks[c]):
                docs[key + (w,)] += 1
    got = {(r["scenic_id"], r["stat_year"], r["stat_month"], r["word"]):
           (r["frequency"], r["doc_count"], r["sentiment"])
           for r in plan.word_cloud_by_period(spark, sf_dir).collect()}
    want = {k: (f, docs[k], (votes[k] > 0) - (votes[k] < 0)) for k, f in freq.items()}
    assert got == want


def test_aspect_scores_by_period(spark, sf_dir, clean, spots):
    rows = [(spots[n], t, s, c) for n, t, s, c in clean if n in spots and s is not None]
    toks = tokens_of({c for *_, c in rows}, "star")
    tags = tags_py({c for *_, c in rows}, lexicons.ASPECT_LEXICON)
    stars, words = defaultdict(list), defaultdict(Counter)
    for sid, t, s, c in rows:
        for period in ((t.year, t.month), (t.year, None), (None, None)):
            for a in tags[c]:
                stars[(sid, *period, a)].append(s)
                words[(sid, *period, a)].update(toks[c])
    want = {k: (half_up(Decimal(sum(v)) / len(v), 2), len(v),
                half_up(Decimal(100 * sum(1 for x in v if x >= 4)) / len(v), 2), top_k(words[k], 10, ","))
            for k, v in stars.items()}
    got = {(r["scenic_id"], r["stat_year"], r["stat_month"], r["aspect_name"]):
           (float(r["score"]), r["comment_count"], float(r["positive_ratio"]), r["keywords"])
           for r in plan.aspect_scores_by_period(spark, sf_dir).collect()}
    assert got == want


def test_aspect_profile_order(spark, sf_dir):
    rows = plan.aspect_profile(spark, sf_dir).collect()
    def key(r):
        return (r["stat_year"] is None, -(r["stat_year"] or 0), r["scenic_id"],
                r["stat_month"] is None, -(r["stat_month"] or 0), r["aspect_name"])
    assert [r["rank"] for r in sorted(rows, key=key)] == list(range(1, len(rows) + 1))


def test_top_words(spark, sf_dir):
    cloud = plan.star_profile_text_job(spark, sf_dir).collect()
    want = sorted(cloud, key=lambda r: (-r["frequency"], r["scenic_id"], r["word"]))[:50]
    got = plan.top_words(spark, sf_dir).orderBy("rank").collect()
    assert [(r["scenic_id"], r["word"]) for r in got] == [(r["scenic_id"], r["word"]) for r in want]


def test_profiles_differ_as_expected(spark):
    # one word three times in a review with p 0.9 and once in a review with p 0.1
    groups = spark.createDataFrame([(1, "A", 1, 0.9), (1, "B", 1, 0.1)],
                                   "scenic_id long, comment string, n long, p double")
    groups = groups.selectExpr("scenic_id", "comment", "n", "cast(n * p as decimal(22,6)) as p_sum")
    occ = spark.createDataFrame([("A", "景色", 3), ("B", "景色", 1)], "comment string, word string, occ long")
    from pyspark.sql import functions as F
    occ_row = ops.occurrence_word_cloud(groups, occ, F.current_date()).first()
    rev_row = ops.review_word_cloud(groups, occ, F.current_date()).first()
    assert (occ_row["frequency"], occ_row["sentiment"]) == (4, 1)
    assert (rev_row["frequency"], rev_row["sentiment"]) == (4, 0)


def test_stopword_table(spark, out_dir):
    path = f"{out_dir}/stop.txt"
    with open(path, "w", encoding="utf-8") as f:
        f.write("  景区 \n\n\t\n的\n一下\n")
    got = sorted(r["word"] for r in ops.stopword_table(spark, ["的", "了"], path).collect())
    assert got == sorted({"的", "了", "景区", "一下"})
    assert sorted(r["word"] for r in ops.stopword_table(spark, ["的", "的"]).collect()) == ["的"]


def test_holdout_accuracy_beats_majority(spark, sf_dir):
    row = plan.sentiment_holdout_accuracy(spark, sf_dir).first()
    assert row["reviews"] > 100
    assert row["accuracy"] > row["majority_share"]


def test_learned_vocabulary_finds_planted_words(spark):
    import random
    rng = random.Random(7)
    filler = "湾雾秋古岩花马星云月风竹兰梅松鹿鹤泉溪峰"
    planted = ["缆车", "夜景", "排队时间"]
    texts = []
    for i in range(400):
        parts = ["".join(rng.choice(filler) for _ in range(rng.randint(2, 6)))]
        parts.append(planted[i % 3])
        parts.append("".join(rng.choice(filler) for _ in range(rng.randint(2, 6))))
        texts.append(("，".join(parts) + str(i),))   # made-up texts with three planted words
    df = spark.createDataFrame(texts, "comment string")
    words = {r["word"] for r in ops.learn_vocabulary(df, min_count=20, min_pmi=2.0).collect()}
    assert set(planted) <= words
    assert not any(len(w) == 2 and all(c in filler for c in w) for w in words)


def test_learned_counts_are_exact(spark):
    df = spark.createDataFrame([("缆车缆车,缆",), ("缆车",), ("缆车缆车,缆",)], "comment string")
    rows = {r["word"]: r["cnt"] for r in ops.learn_vocabulary(df, min_count=1, min_pmi=-100).collect()}
    # distinct texts: "缆车缆车,缆" and "缆车"; n-grams counted once per distinct text occurrence
    assert rows["缆车"] == 3 and rows["车缆"] == 1 and rows["缆车缆"] == 1 and rows["缆车缆车"] == 1


def test_word_lists_change_a_job(spark, sf_dir, out_dir):
    cloud = {r["word"] for r in plan.star_profile_text_job(spark, sf_dir).select("word").distinct().collect()}
    left_out, kept = sorted(w for w in cloud if len(w) == 2 and w in VOCAB)[:2]
    with open(f"{out_dir}/stop.txt", "w", encoding="utf-8") as f:
        f.write(left_out + "\n")
    words = plan.WordLists(vocabulary=[left_out, kept], aspects={"one": [kept]}).with_stopword_file(
        spark, f"{out_dir}/stop.txt")
    got = {r["word"] for r in plan.star_profile_text_job(spark, sf_dir, words=words).select("word").distinct().collect()}
    assert kept in got and left_out not in got
    assert not {w for w in got if w in VOCAB} - {kept}
    assert {r["aspect_name"] for r in plan.aspect_tagging(spark, sf_dir, words).collect()} == {"one"}


def test_vocabulary_counts_its_n_grams_once(spark):
    comments = spark.createDataFrame([(f"天地 天地。{n} 人山人海",) for n in range(6)], "comment string")
    learned = ops.learn_vocabulary(comments, min_pmi=0.5)
    assert "regexp_extract_all" not in learned._jdf.queryExecution().optimizedPlan().toString()
    assert {(r.word, r.cnt) for r in learned.collect()} >= {("天地", 12), ("人山人海", 6)}
