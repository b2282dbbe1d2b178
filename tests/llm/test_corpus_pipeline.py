"""Stages from documents to training sequences, on small texts made up for the tests."""

from __future__ import annotations

import corpus_pipeline
from tripscope.llm import repeats

SCHEMA = "doc_id long, text string, n_chars int"


def _words(name: str, count: int) -> str:
    return " ".join(f"{name}{n}" for n in range(count))


def test_passages_of_over_fifty_words_are_cut_however_short(spark):
    long, short = _words("a", 51), _words("b", 50)
    assert len(long) < 400
    texts = [f"{_words('c', 9)}\n{long} {_words('d', 9)}", f"{long}\t{_words('é', 9)}", f"{_words('f', 9)} {long}",
             f"{short} {_words('g', 9)}", f"{_words('h', 9)} {short}", "x" * 450 + " one", "two " + "x" * 450, None]
    docs = spark.createDataFrame([(n, t, len(t or "")) for n, t in enumerate(texts)], SCHEMA)
    got = {r.doc_id: (r.text, r.n_chars) for r in corpus_pipeline.drop_repeated_passages(spark, docs, "").collect()}
    want = [f"{_words('c', 9)}\n{_words('d', 9)}", _words("é", 9), f"{_words('f', 9)} ", *texts[3:5], " one", "two ", None]
    assert got == {n: (t, None if t is None else len(t)) for n, t in enumerate(want)}


def test_passages_are_cut_with_one_python_worker_a_task(spark, capsys):
    docs = spark.createDataFrame([(n, f"{_words('a', 60)} {n}", 300) for n in range(3)], SCHEMA)
    repeats.remove_repeated_words(docs, 51).explain()
    plan = capsys.readouterr().out
    between = plan[plan.index("ArrowEvalPython [_without_words"):plan.index("ArrowEvalPython [_codes_sha256")]
    assert plan.count("ArrowEvalPython") == 2 and "Exchange" in between


def test_near_copies_without_an_id_are_dropped(spark):
    one, two, three = _words("a", 90), _words("b", 90), _words("c", 90)
    rows = [(5, one), (None, one), (None, one + " end"), (None, two), (None, two), (None, two + " end"), (None, three), (None, None)]
    docs = spark.createDataFrame([(n, t, len(t or "")) for n, t in rows], SCHEMA)
    got = [(r.doc_id, r.text) for r in corpus_pipeline.drop_near_copies(spark, docs, "").collect()]
    assert len(got) == 4 and {(5, one), (None, three), (None, None)} < set(got)
    assert sum(t in (two, two + " end") for _, t in got) == 1
