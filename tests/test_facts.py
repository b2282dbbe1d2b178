"""Loading reviews into the fact table."""

from __future__ import annotations

import os

import duckdb
import pytest

from tripscope.plans import facts, reviews


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def test_only_new_reviews_are_added_and_only_once(spark, folder, out_dir):
    def rows(table, columns):
        return duckdb.sql(f"SELECT {columns} FROM '{folder}/{table}.parquet'").fetchall()
    names = {}
    for spot, name in rows("scenic_spot", "scenic_id, scenic_name"):
        names[name] = max(spot, names.get(name, spot))
    clean = [r for r in reviews.clean_review_rows(spark, folder).collect()]
    keys, lost = {}, 0
    for r in clean:
        if r.star is not None and 1 <= r.star <= 5 and r.scenic_name in names:
            keys.setdefault((names[r.scenic_name], r.comment_time, r.star, r.comment[:500]), set()).add(r.rowkey)
        else:
            lost += 1
    stored = rows("review_fact", "scenic_id, comment_time, star, comment_short, review_id")
    for fact in stored:
        keys.pop(fact[:4], None)
    got = facts.review_fact_load(spark, folder).collect()
    assert len(got) == len(keys) > 0
    assert all(r.hbase_rowkey in keys[r.scenic_id, r.comment_time, r.star, r.comment_short] for r in got)
    ids = [r.review_id for r in got]
    assert len(set(ids)) == len(ids) and min(ids) > max(f[4] for f in stored)
    assert {(r.user_id, r.price, r.has_strategy) for r in got} == {(None, None, 0)}

    assert facts.run_review_fact_load(spark, folder, f"{out_dir}/one") == len(got)
    assert spark.read.parquet(f"{out_dir}/one/not_loaded").count() == lost
    assert facts.run_review_fact_load(spark, folder, f"{out_dir}/two", f"{out_dir}/one/review_fact") == 0
    assert spark.read.parquet(f"{out_dir}/two/review_fact").count() == len(stored) + len(got)
