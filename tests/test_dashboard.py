"""Dashboard documents against the jobs they are made from."""

from __future__ import annotations

from collections import Counter, defaultdict

from tripscope.operators import dashboard
from tripscope.plans import text as jobs
from tripscope.sources.tables import read_table


def test_documents_hold_what_the_jobs_give(spark, data_root):
    folder = f"{data_root}/odd"
    got = {r.scenic_id: r for r in jobs.attraction_dashboard_documents(spark, folder).collect()}
    spots = read_table(spark, folder, "scenic_spot").select("scenic_id", "scenic_name").collect()
    assert {s: r.scenic_name for s, r in got.items()} == dict(map(tuple, spots)) and len(got) == len(spots)
    trend, aspects, words = defaultdict(Counter), defaultdict(list), defaultdict(list)
    for r in read_table(spark, folder, "review_fact").select("scenic_id", "comment_time").collect():
        trend[r.scenic_id][f"{r.comment_time:%Y-%m}"] += 1
    for r in jobs.aspect_scores_by_period(spark, folder).where("stat_year IS NULL").collect():
        aspects[r.scenic_id].append((r.aspect_name, r.score, r.comment_count, r.positive_ratio, r.keywords))
    for r in jobs.word_cloud_by_period(spark, folder).where("stat_year IS NULL").collect():
        words[r.scenic_id].append((-r.frequency, r.word, r.sentiment))
    for spot, r in got.items():
        assert list(zip(r.months, r.counts, strict=True)) == sorted(trend[spot].items())[-36:]
        assert [tuple(a) for a in r.aspects] == sorted(aspects[spot])
        assert [tuple(w) for w in r.words] == [(w, -n, s) for n, w, s in sorted(words[spot])[:50]]
    assert any(r.words and r.aspects and r.months for r in got.values()) and any(not r.words for r in got.values())


def test_long_lists_are_cut_to_the_latest_and_the_most_frequent(spark):
    spots = spark.createDataFrame([(1, "塔"), (2, None)], "scenic_id long, scenic_name string")
    facts = spark.sql("SELECT id % 2 * 8 + 1 AS scenic_id, timestamp_ntz'2018-03-05 00:00:00' + make_ym_interval(0, int(id div 2)) AS comment_time FROM range(100)")
    aspects = spark.createDataFrame([], "scenic_id long, aspect_name string, score decimal(3,2), comment_count int, positive_ratio decimal(5,2), keywords string")
    words = spark.sql("SELECT 1L AS scenic_id, concat('w', id) AS word, id AS frequency, 1 AS sentiment FROM range(70)")
    one, two = dashboard.attraction_documents(spots, facts, aspects, words).orderBy("scenic_id").collect()
    assert (one.months[0], one.months[-1], len(one.months), set(one.counts)) == ("2019-05", "2022-04", 36, {1})
    assert [w.word for w in one.words] == [f"w{n}" for n in range(69, 19, -1)] and one.aspects == []
    assert (two.months, two.counts, two.aspects, two.words) == ([], [], [], [])
