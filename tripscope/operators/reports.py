"""Rating reports over clean reviews.

All four reports are grouping sets of one aggregate, so the clean reviews are
read once and shuffled once; partial aggregation absorbs a dominant attraction.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripscope.functions.numbers import ratio_half_up

REPORT_COLUMNS = ("report", "scenic_name", "ym", "star", "comment_cnt", "avg_star")


def _with_ym(clean: DataFrame) -> DataFrame:
    return clean.withColumn("ym", F.date_format("comment_time", "yyyy-MM"))


def rating_reports(clean: DataFrame) -> DataFrame:
    """Four reports in one table, told apart by ``report``:

    * ``attraction``: per scenic_name
    * ``month``: per ym (``yyyy-MM``)
    * ``attraction_month``: per scenic_name and ym
    * ``star``: per star value, NULL star its own group

    ``comment_cnt`` counts clean rows, repeats included; ``avg_star`` is the mean
    of non-NULL stars rounded half up to 2 places (NULL in ``star`` rows).
    Columns outside a report's grain are NULL.
    """
    g = _with_ym(clean).groupingSets(
        [["scenic_name"], ["ym"], ["scenic_name", "ym"], ["star"]],
        "scenic_name", "ym", "star",
    ).agg(
        F.grouping_id().alias("_gid"),
        F.count(F.lit(1)).alias("comment_cnt"),
        F.sum("star").alias("_star_sum"),
        F.count("star").alias("_star_n"),
    )
    # grouping_id bits (scenic_name, ym, star): 1 marks a column outside the set.
    report = (F.when(F.col("_gid") == 3, "attraction")
               .when(F.col("_gid") == 5, "month")
               .when(F.col("_gid") == 1, "attraction_month")
               .otherwise("star"))
    avg = F.when(F.col("_gid") != 6, ratio_half_up(F.col("_star_sum"), F.col("_star_n"), 2))
    return g.select(report.alias("report"), "scenic_name", "ym", "star", "comment_cnt",
                    avg.alias("avg_star"))


def attraction_popularity(clean: DataFrame) -> DataFrame:
    """Per scenic_name: comment_cnt and avg_star, most reviewed first, all kept."""
    return (clean.groupBy("scenic_name")
                 .agg(F.count(F.lit(1)).alias("comment_cnt"),
                      ratio_half_up(F.sum("star"), F.count("star"), 2).alias("avg_star"))
                 .orderBy(F.desc("comment_cnt"), "scenic_name"))


def monthly_trend(clean: DataFrame) -> DataFrame:
    """Per ym: comment_cnt and avg_star, in month order; empty months absent."""
    return (_with_ym(clean).groupBy("ym")
            .agg(F.count(F.lit(1)).alias("comment_cnt"),
                 ratio_half_up(F.sum("star"), F.count("star"), 2).alias("avg_star"))
            .orderBy("ym"))


def star_distribution(clean: DataFrame) -> DataFrame:
    """``(star, cnt)`` over all reviews, NULL star its own group, by star."""
    return clean.groupBy("star").agg(F.count(F.lit(1)).alias("cnt")).orderBy("star")


def attraction_star_distribution(clean: DataFrame, scenic_name: str) -> DataFrame:
    """``(star, cnt)`` for one attraction (exact name), by star."""
    return star_distribution(clean.where(F.col("scenic_name") == F.lit(scenic_name)))


def attraction_month_heat(clean: DataFrame) -> DataFrame:
    """Per scenic_name and ym: comment_cnt and avg_star, busiest first."""
    return (_with_ym(clean).groupBy("scenic_name", "ym")
            .agg(F.count(F.lit(1)).alias("comment_cnt"),
                 ratio_half_up(F.sum("star"), F.count("star"), 2).alias("avg_star"))
            .orderBy(F.desc("comment_cnt"), "scenic_name", "ym"))


def attraction_statistics(clean: DataFrame) -> DataFrame:
    """Per scenic_name (non-NULL stars only): comment_count, avg_star and the first
    and last comment times, before ids are assigned."""
    rated = clean.where(F.col("star").isNotNull())
    return rated.groupBy("scenic_name").agg(
        F.count(F.lit(1)).alias("comment_count"),
        ratio_half_up(F.sum("star"), F.count("star"), 2).alias("avg_star"),
        F.min("comment_time").alias("first_comment_time"),
        F.max("comment_time").alias("last_comment_time"),
    )
