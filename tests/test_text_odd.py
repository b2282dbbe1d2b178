"""The text checks of test_text, run on the small tables with NULLs, repeated
rows and repeated keys."""

from __future__ import annotations

import pytest

from tests import test_text as t
from tripscope.plans import reviews


@pytest.fixture(scope="module")
def odd(data_root):
    return f"{data_root}/odd"


@pytest.fixture(scope="module")
def odd_clean(spark, odd):
    return [(r["scenic_name"], r["comment_time"], r["star"], r["comment"])
            for r in reviews.clean_review_rows(spark, odd).collect()]


@pytest.fixture(scope="module")
def odd_spots(spark, odd):
    ids = {}
    for r in spark.read.parquet(f"{odd}/scenic_spot.parquet").collect():
        ids[r["scenic_name"]] = max(ids.get(r["scenic_name"], r["scenic_id"]), r["scenic_id"])
    return ids


@pytest.fixture(scope="module")
def odd_scores(spark, odd):
    return {r["comment"]: r["p"] for r in t.plan.sentiment_scoring(spark, odd).collect()}


def test_tokens(spark, odd, odd_clean):
    for profile in ("star", "occurrence", "review"):
        t.test_review_tokens(spark, odd, odd_clean, profile)


def test_model_and_scores(spark, odd, odd_clean):
    t.test_model_fit(spark, odd, odd_clean)
    t.test_scoring(spark, odd, odd_clean)


def test_profiles(spark, odd, odd_clean, odd_spots, odd_scores):
    t.test_star_profile(spark, odd, odd_clean)
    t.test_occurrence_profile(spark, odd, odd_clean, odd_spots, odd_scores)
    t.test_review_profile(spark, odd, odd_clean, odd_scores)


def test_periods(spark, odd, odd_clean, odd_spots):
    t.test_word_cloud_by_period(spark, odd, odd_clean, odd_spots)
    t.test_aspect_scores_by_period(spark, odd, odd_clean, odd_spots)
