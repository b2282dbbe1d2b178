"""Dropping documents by quality keeps all others as they are."""

from __future__ import annotations

from tripscope.llm import quality


def test_rows_stay_as_they_are(spark):
    # Made-up texts: good ones are sentences, bad ones are symbols.
    good, bad = "The old harbour has a small museum. We liked it a lot.", "$$$ ### 0000 !!!! %%% >>>> $$$"
    rows = [(n, f"{(bad, good)[n % 2]} {n}", "a", [n]) for n in range(200)]
    docs = spark.createDataFrame([*rows, (None, None, None, None), (1, rows[1][1], "again", None)], "doc_id long, text string, score string, predicted array<int>")
    labels = spark.createDataFrame([(n, n % 2) for n in range(150)], "doc_id long, quality int")
    model = quality.fit(docs.where("doc_id IS NOT NULL"), labels)
    kept = quality.keep_good(docs, model)
    assert kept.schema == docs.schema
    got = [tuple(r) for r in kept.where("text IS NOT NULL").collect()]
    assert sorted(got, key=str) == sorted([*[r for r in rows if r[0] % 2], (1, rows[1][1], "again", None)], key=str)
    empty = quality.score_documents(docs.where("text IS NULL"), model).first().predicted
    assert kept.where("text IS NULL").count() == empty
    assert quality.keep_good(docs.limit(0), model).count() == 0
