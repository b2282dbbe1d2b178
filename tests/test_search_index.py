"""The index behind the keyword search."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tests.oracle import multiset
from tripscope.operators import search_index
from tripscope.plans import lookups


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def test_terms(spark):
    texts = ["Ab b", "😀a😀", "", None, "x"]
    got = [r[0] for r in spark.createDataFrame([(t,) for t in texts], "t string").select(search_index.terms(F.col("t"))).collect()]
    assert got == [["a", "b", " ", "b", "ab", "b ", " b"], ["😀", "a", "😀", "😀a", "a😀"], [], [], ["x"]]


def test_index_lists_each_term_of_each_entry_once(spark, folder):
    want = set()
    spots, consumption, cities = [df.collect() for df in lookups._searched(spark, folder)]
    entries = [(1, r.scenic_id, r.scenic_name, (r.scenic_name, r.address, r.category)) for r in spots]
    entries += [(2, None, r.destination, (r.destination,)) for r in consumption] + [(3, None, r.city, (r.city,)) for r in cities]
    for *entry, texts in entries:
        for text in texts:
            low = (text or "").lower()
            want |= {(term, *entry) for i in range(len(low)) for term in (low[i], low[i:i + 2])}
    got = [tuple(r) for r in lookups.federated_search_index(spark, folder).collect()]
    assert len(got) == len(set(got)) and set(got) == want


def test_search_by_index_finds_the_same_rows(spark, folder, out_dir):
    lookups.run_search_index(spark, folder, f"{out_dir}/index")
    some = spark.read.parquet(f"{folder}/scenic_spot.parquet").where("address IS NOT NULL").orderBy("scenic_id").first()
    for keyword in ("湖", "公园", some.scenic_name, some.address[:3].upper(), "osterra", "园公园", "nowhere", ""):
        want = lookups.federated_search(spark, folder, keyword)
        got = lookups.indexed_search(spark, folder, f"{out_dir}/index", keyword)
        assert got.columns == want.columns and multiset(got.collect()) == multiset(want.collect()), keyword


def test_update_equals_a_new_index(spark):
    def entries(rows):
        df = spark.createDataFrame(rows, "source int, scenic_id long, scenic_name string, text string")
        return search_index.with_version(df.withColumn("terms", search_index.terms(F.col("text"))).drop("text"))
    old = entries([(1, 1, "stays", "stays"), (1, 2, "moves", "old place"), (2, None, "goes", "goes"), (2, None, "both", "both")])
    new = entries([(1, 1, "stays", "stays"), (1, 2, "moves", "new place"), (3, None, "comes", "comes"), (2, None, "both", "both")])
    got = search_index.updated_postings(search_index.postings(old), old.drop("terms"), new)
    assert multiset(got.collect()) == multiset(search_index.postings(new).collect())


def test_search_reads_only_lists_of_the_keyword(spark, data_root, out_dir):
    lookups.run_search_index(spark, f"{data_root}/sf0.01", f"{out_dir}/index")
    index = spark.read.parquet(f"{out_dir}/index/postings")
    plan = search_index.candidates(index, ["公园"])._jdf.queryExecution().toString()
    assert "PushedFilters: [IsNotNull(term), EqualTo(term,公园)]" in plan or "PushedFilters: [In(term" in plan
