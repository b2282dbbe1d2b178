"""Results of cities and provinces agree with those of their attractions."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from tripscope.plans import text as jobs


def test_regions_add_up(spark, data_root, out_dir):
    folder = f"{data_root}/odd"
    want = defaultdict(Counter)
    for r in jobs.word_cloud_by_period(spark, folder).collect():
        for level, region in (("city", r.city_id), ("province", r.province_id)):
            if region is not None:
                want[level, region, r.stat_year, r.stat_month, r.word].update(frequency=r.frequency, doc_count=r.doc_count)
    jobs.run_regional_word_cloud(spark, folder, f"{out_dir}/sums", f"{out_dir}/cloud")
    got = {tuple(r)[:5]: Counter(frequency=r.frequency, doc_count=r.doc_count) for r in spark.read.parquet(f"{out_dir}/cloud").collect()}
    assert got == want and {k[0] for k in got} == {"city", "province"}

    sums, scores = defaultdict(lambda: [0, 0.0, 0.0]), {}
    for r in jobs.aspect_scores_by_period(spark, folder).where("stat_month IS NOT NULL").collect():
        for level, region in (("city", r.city_id), ("province", r.province_id)):
            for period in ((r.stat_year, r.stat_month), (r.stat_year, None), (None, None)):
                if region is not None:
                    own = sums[level, region, *period, r.aspect_name]
                    own[0] += r.comment_count
                    own[1] += r.comment_count * float(r.score)
                    own[2] += r.comment_count * float(r.positive_ratio)
    for r in jobs.regional_aspect_scores(spark, folder).collect():
        scores[tuple(r)[:5]] = r
    assert scores.keys() == sums.keys()
    for key, (n, stars, positive) in sums.items():
        assert (scores[key].comment_count, scores[key].score, scores[key].positive_ratio) == (
            n, pytest.approx(stars / n, abs=0.011), pytest.approx(positive / n, abs=0.011))


def test_attractions_are_added_up_in_their_city(spark, out_dir, monkeypatch):
    spots = [(n, f"spot {n}", 1 if n < 20 else 2) for n in range(30)]
    feed = [(f"spot {n}", f"2024-0{1 + n % 2}-0110:00:00", "5" if n % 4 else "1", f"漂亮,饭店,漂亮 {n}") for n in range(30)]
    for name, rows, schema in (("scenic_spot", spots, "scenic_id long, scenic_name string, city_id long"),
                               ("city", [(1, 7), (2, 7)], "city_id long, province_id long"),
                               ("review_feed", feed, "spot_name string, review_time string, star string, review_text string")):
        spark.createDataFrame(rows, schema).write.parquet(f"{out_dir}/{name}.parquet")
    stored, materialize = {}, jobs.materialize
    monkeypatch.setattr(jobs, "materialize", lambda df, name: stored.setdefault(name, materialize(df, name)))
    words = jobs.WordLists(["漂亮", "饭店"], [], {"a `view`, or (b.c)": ["漂亮"], "food": ["饭店"], "none": ["雪"]})
    got = {(r.level, r.region_id, r.stat_year, r.stat_month, r.aspect_name): (r.score, r.comment_count, r.positive_ratio, r.keywords)
           for r in jobs.regional_aspect_scores(spark, out_dir, words).collect()}
    assert len(got) == 2 * 3 * (1 + 1 + 2)
    for aspect in ("a `view`, or (b.c)", "food"):
        assert got["city", 1, None, None, aspect] == (4.0, 20, 75.0, "漂亮,饭店")
        assert got["province", 7, 2024, 2, aspect] == (5.0, 15, 100.0, "漂亮,饭店")
    # Two cities, months and words, however many attractions there are.
    assert stored["monthly-words"].count() == 2 * 2 * 2
