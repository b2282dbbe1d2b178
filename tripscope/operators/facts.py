"""Loading clean reviews into the review fact table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripscope.operators.relate import name_to_greatest_id, number_rows
from tripscope.operators.text import text_key

#: Characters of a review that the fact table keeps.
SHORT = 500
#: What makes two facts the same.
IDENTITY = ("scenic_id", "comment_time", "star", "text_key")


def load_problem() -> Column:
    """Why a clean review can't be loaded, or NULL."""
    return F.when(F.col("star").isNull(), "star") \
        .when(~F.col("star").between(1, 5), "star").when(F.col("scenic_id").isNull(), "attraction")


def loadable_reviews(clean: DataFrame, spots: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Clean reviews that can be loaded, with ``scenic_id``, and the others, with ``reason``: ``star`` if
    it isn't from 1 to 5, ``attraction`` if its name is unknown. Of ids that share a name the greatest counts."""
    known = clean.join(name_to_greatest_id(spots, "scenic_name", "scenic_id"), "scenic_name", "left").withColumn("reason", load_problem())
    return known.where("reason IS NULL").drop("reason"), known.where("reason IS NOT NULL").drop("scenic_id")


def new_facts(reviews: DataFrame, stored: DataFrame) -> DataFrame:
    """The facts that ``reviews`` add to those that are ``stored``, in the layout of the fact table.

    One for each distinct attraction, time, star and beginning of the text, unless it is stored
    already; a stored row without a text equals none. New ids follow the greatest stored one. Texts
    are compared by keys of fixed length, so the stored ones aren't shuffled themselves.
    """
    short = F.substring("comment", 1, SHORT)
    own = reviews.withColumn("text_key", text_key(short)).groupBy(*IDENTITY) \
        .agg(F.min(F.struct(F.col("rowkey"), short.alias("comment_short"))).alias("row"))
    known = stored.where("comment_short IS NOT NULL").withColumn("text_key", text_key(F.col("comment_short"))).select(*IDENTITY)
    added = number_rows(own.join(known, list(IDENTITY), "left_anti"), [*IDENTITY], "number")
    last = stored.agg(F.coalesce(F.max("review_id"), F.lit(0))).scalar()
    return added.select(
        (last + F.col("number")).cast("long").alias("review_id"), F.col("scenic_id").cast("long").alias("scenic_id"),
        F.lit(None).cast("long").alias("user_id"), "comment_time", "star", F.lit(None).cast("decimal(10,2)").alias("price"),
        F.lit(0).alias("has_strategy"), F.col("row.comment_short").alias("comment_short"), F.col("row.rowkey").alias("hbase_rowkey"))
