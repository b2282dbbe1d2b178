"""Jobs that keep the review fact table up to date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripscope.operators import facts
from tripscope.plans.reviews import clean_review_rows
from tripscope.session import intermediate_tables
from tripscope.sources.tables import read_table


def review_fact_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The facts that the crawled reviews add to the fact table."""
    loadable, _ = facts.loadable_reviews(clean_review_rows(spark, data_dir), read_table(spark, data_dir, "scenic_spot"))
    return facts.new_facts(loadable, read_table(spark, data_dir, "review_fact"))


@intermediate_tables()
def run_review_fact_load(spark: SparkSession, data_dir: str, out_dir: str, stored_path: str | None = None) -> int:
    """Load the crawled reviews and return how many facts were added.

    Writes under ``out_dir``: ``review_fact``, the stored facts as they are and the new ones, and
    ``not_loaded``, the clean reviews that can't be loaded, with the reason. ``stored_path`` is the
    ``review_fact`` of an earlier run; loading the same reviews onto it adds nothing. It can't be the
    one that is written."""
    out = out_dir.rstrip("/")
    stored = spark.read.parquet(stored_path) if stored_path else read_table(spark, data_dir, "review_fact")
    loadable, others = facts.loadable_reviews(clean_review_rows(spark, data_dir), read_table(spark, data_dir, "scenic_spot"))
    stored.write.mode("overwrite").parquet(f"{out}/review_fact")
    before = spark.read.parquet(f"{out}/review_fact").count()
    facts.new_facts(loadable, stored).select(*stored.columns).write.mode("append").parquet(f"{out}/review_fact")
    others.write.mode("overwrite").parquet(f"{out}/not_loaded")
    return spark.read.parquet(f"{out}/review_fact").count() - before
