"""Checks and derived metrics over the relational review store
(review_fact, scenic_spot, city)."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripscope.functions.numbers import mean_half_up, ratio_half_up
from tripscope.operators.relate import attach_geography

VIOLATION_COLUMNS = ("table_name", "rule", "column_name", "violations")


def _rule_rows(agg_df: DataFrame, table: str, rules: list[tuple[str, str, F.Column]]) -> DataFrame:
    """One aggregate pass computing several rule counts, unpivoted to rows."""
    counts = agg_df.agg(*[F.count_if(cond).alias(f"r{i}") for i, (_, _, cond) in enumerate(rules)])
    stacked = F.array(*[F.struct(F.lit(rule).alias("rule"), F.lit(col).alias("column_name"),
                                 F.col(f"r{i}").cast("long").alias("violations"))
                        for i, (rule, col, _) in enumerate(rules)])
    return counts.select(F.explode(stacked).alias("v")).select(
        F.lit(table).alias("table_name"), "v.rule", "v.column_name", "v.violations")


def _primary_key_rows(df: DataFrame, table: str, key: str) -> DataFrame:
    """Rows whose key is NULL or shared with another row."""
    per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    bad = F.when(F.col(key).isNull() | (F.col("n") > 1), F.col("n")).otherwise(F.lit(0))
    return per_key.agg(F.coalesce(F.sum(bad), F.lit(0)).cast("long").alias("violations")).select(
        F.lit(table).alias("table_name"), F.lit("primary_key").alias("rule"),
        F.lit(key).alias("column_name"), "violations")


def _foreign_key_rows(child: DataFrame, table: str, col: str, parent: DataFrame, parent_key: str) -> DataFrame:
    """Non-NULL child values without a matching parent key."""
    keys = parent.select(F.col(parent_key).alias(col)).where(F.col(col).isNotNull()).distinct()
    orphans = child.select(col).where(F.col(col).isNotNull()).join(keys, col, "left_anti")
    return orphans.agg(F.count(F.lit(1)).cast("long").alias("violations")).select(
        F.lit(table).alias("table_name"), F.lit("foreign_key").alias("rule"),
        F.lit(col).alias("column_name"), "violations")


def constraint_violations(review_fact: DataFrame, scenic_spot: DataFrame, city: DataFrame) -> DataFrame:
    """Rows breaking each declared rule of the review store, zeros included:
    primary keys, not-null columns, foreign keys, the star range and the
    strategy flag's values."""
    parts = [
        _primary_key_rows(review_fact, "review_fact", "review_id"),
        _primary_key_rows(scenic_spot, "scenic_spot", "scenic_id"),
        _primary_key_rows(city, "city", "city_id"),
        _rule_rows(review_fact, "review_fact", [
            ("not_null", "scenic_id", F.col("scenic_id").isNull()),
            ("not_null", "comment_time", F.col("comment_time").isNull()),
            ("not_null", "star", F.col("star").isNull()),
            ("range", "star", (F.col("star") < 1) | (F.col("star") > 5)),
            ("enum", "has_strategy", F.col("has_strategy").isNotNull() & ~F.col("has_strategy").isin(0, 1)),
        ]),
        _rule_rows(scenic_spot, "scenic_spot", [
            ("not_null", "scenic_name", F.col("scenic_name").isNull()),
            ("not_null", "city_id", F.col("city_id").isNull()),
        ]),
        _rule_rows(city, "city", [
            ("not_null", "city_name", F.col("city_name").isNull()),
            ("not_null", "province_id", F.col("province_id").isNull()),
        ]),
        _foreign_key_rows(review_fact, "review_fact", "scenic_id", scenic_spot, "scenic_id"),
        _foreign_key_rows(scenic_spot, "scenic_spot", "city_id", city, "city_id"),
    ]
    return reduce(DataFrame.unionByName, parts)


def table_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table: row count and least first-column value as decimal text."""
    parts = []
    for name, df in tables.items():
        key = df.columns[0]
        parts.append(df.agg(F.count(F.lit(1)).alias("row_count"), F.min(key).alias("_k")).select(
            F.lit(name).alias("table_name"), "row_count", F.col("_k").cast("string").alias("first_key")))
    return reduce(DataFrame.unionByName, parts)


def reviews_with_geography(review_fact: DataFrame, scenic_spot: DataFrame, city: DataFrame) -> DataFrame:
    """review_id, scenic_id, city_id and province_id per review."""
    return attach_geography(review_fact.select("review_id", "scenic_id"), scenic_spot, city) \
        .select("review_id", "scenic_id", "city_id", "province_id")


def province_monthly_reviews(review_fact: DataFrame, scenic_spot: DataFrame, city: DataFrame) -> DataFrame:
    """Per province (NULL its own group) and month: reviews, mean star (2 places,
    half up) and distinct attractions reviewed."""
    geo = attach_geography(review_fact.select("scenic_id", "comment_time", "star"), scenic_spot, city)
    return geo.groupBy("province_id", F.date_format("comment_time", "yyyy-MM").alias("ym")).agg(
        F.count(F.lit(1)).alias("reviews"),
        ratio_half_up(F.sum("star"), F.count("star"), 2).alias("avg_star"),
        F.count_distinct("scenic_id").alias("attractions"),
    )


def refresh_attraction_metrics(scenic_spot: DataFrame, review_fact: DataFrame) -> DataFrame:
    """Recompute each attraction's review count, mean star and mean price from
    the review facts; with no reviews the count is 0 and the stored means stay."""
    per_spot = review_fact.groupBy("scenic_id").agg(
        F.count(F.lit(1)).alias("_n"),
        ratio_half_up(F.sum("star"), F.count("star"), 2).alias("_score"),
        mean_half_up(F.sum("price"), F.count("price"), 2, 2).alias("_price"),
    )
    joined = scenic_spot.join(per_spot, "scenic_id", "left")
    return joined.select(
        "scenic_id", "scenic_name", "city_id", "category",
        F.coalesce(F.col("_price").try_cast("decimal(10,2)"), F.col("avg_price")).alias("avg_price"),
        F.coalesce(F.col("_score").try_cast("decimal(3,2)"), F.col("avg_score")).alias("avg_score"),
        F.coalesce(F.col("_n"), F.lit(0)).cast("int").alias("review_count"),
        "address",
    )


def approx_reviewers(review_fact: DataFrame, log_buckets: int = 14) -> DataFrame:
    """Per attraction: estimated distinct known reviewers, from a HyperLogLog sketch of
    2 ** ``log_buckets`` buckets that counts small groups exactly."""
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg("user_id", F.lit(log_buckets)))
    return review_fact.groupBy("scenic_id").agg(F.coalesce(estimate, F.lit(0)).cast("long").alias("reviewers"))


def approx_price_quantiles(review_fact: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per attraction: approximate median and 90th percentile of known prices.
    Rank error is at most n / ``accuracy`` (exact for small groups)."""
    priced = review_fact.where(F.col("price").isNotNull())
    q = F.percentile_approx(F.col("price").cast("double"), [0.5, 0.9], accuracy)
    return priced.groupBy("scenic_id").agg(q.alias("_q")).select(
        "scenic_id", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))
