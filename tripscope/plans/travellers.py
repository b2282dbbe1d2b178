"""Jobs on what travellers review together and how they move."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripscope.operators import travellers
from tripscope.session import intermediate_tables, materialize
from tripscope.sources.tables import read_table


def attraction_companions(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """For each attraction, the others that most of its reviewers also reviewed."""
    return travellers.companions(read_table(spark, data_dir, "review_fact"), k)


def traveller_recommendations(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """For each traveller, attractions that reviewers of the same ones also reviewed."""
    facts = read_table(spark, data_dir, "review_fact")
    return travellers.recommendations(facts, materialize(travellers.companions(facts), "companions"), n)


@intermediate_tables()
def run_traveller_recommendations(spark: SparkSession, data_dir: str, out_path: str) -> None:
    """Write the recommendations, replacing those of an earlier run."""
    traveller_recommendations(spark, data_dir).write.mode("overwrite").parquet(out_path)


def traveller_city_flows(spark: SparkSession, data_dir: str, gap_days: int = 30) -> DataFrame:
    """How many travellers move from each city to each other city within a trip."""
    return travellers.city_flows(*[read_table(spark, data_dir, t) for t in ("review_fact", "scenic_spot", "city")], gap_days)
