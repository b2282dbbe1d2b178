"""The approximate word cloud on skewed and on flat counts."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tripscope.operators import summaries
from tripscope.plans import destinations, text


def check(got, exact, k=100):
    """Counts are within 1 %, and only words near the k-th count may differ."""
    counts = {r.keyword: r.cnt for r in exact.collect()}
    least = sorted(counts.values(), reverse=True)[:k][-1]
    found = {r.keyword: r.cnt for r in got.collect()}
    assert 0 < len(found) <= k
    assert all(abs(cnt - counts[word]) <= 0.01 * counts[word] and counts[word] >= 0.98 * least for word, cnt in found.items())
    assert {word for word, cnt in counts.items() if cnt >= 1.02 * least} <= set(found)


def comments(spark, copies):
    """Made-up words of two characters, the n-th of 20,000 as often as ``copies`` says."""
    word = F.expr("decode(unhex(concat(hex(19968 + id div 150), hex(19968 + id % 150))), 'UTF-16BE')")
    return spark.range(20000).select(F.repeat(F.concat(word, F.lit(" ")), copies).alias("content"))


def test_skewed_counts_come_from_the_summary(spark, monkeypatch):
    table = comments(spark, F.when(F.col("id") < 120, 5000 - 20 * F.col("id")).otherwise(1).cast("int"))
    exact = summaries.script_run_counts(table).cache()
    monkeypatch.setattr(summaries, "global_word_cloud", None)
    # Fewer counters than words.
    check(summaries.approx_word_cloud(table, tracked=15000, tolerance=0.1), exact)


def test_flat_counts_are_counted(spark):
    table = comments(spark, F.lit(3))
    got = summaries.approx_word_cloud(table, tracked=1000)
    assert got.count() == 100 and {r.cnt for r in got.collect()} == {3}
    assert summaries.approx_word_cloud(table.where("false")).count() == 0


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_comments(spark, data_root, name):
    folder = os.path.join(data_root, name)
    check(text.approx_top_words(spark, folder), summaries.script_run_counts(destinations.comment_load(spark, folder)))
