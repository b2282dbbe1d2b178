"""Intermediate tables and their removal."""

from __future__ import annotations

import os

import pytest

from tripscope.plans import text
from tripscope.session import intermediate_tables, materialize, shared_dir


def tables(spark):
    folder = f"{shared_dir(spark).removeprefix('file:')}/tripscope"
    return set(os.listdir(folder)) if os.path.isdir(folder) else set()


def test_tables_are_removed_at_the_end_and_after_errors(spark):
    kept = materialize(spark.range(3), "kept")
    before = tables(spark)
    with intermediate_tables():
        inner = materialize(spark.range(5), "inner")
        assert inner.count() == 5 and len(tables(spark) - before) == 1
    assert tables(spark) == before and kept.count() == 3
    with pytest.raises(ValueError, match="stop"), intermediate_tables():
        materialize(spark.range(5), "inner")
        raise ValueError("stop")
    assert tables(spark) == before


def test_a_written_text_job_leaves_only_its_results(spark, sf_dir, out_dir):
    before = tables(spark)
    text.run_star_profile_job(spark, sf_dir, out_dir)
    assert tables(spark) == before
    assert spark.read.option("header", True).csv(f"{out_dir}/scenic_aspect_analysis").count() > 0
