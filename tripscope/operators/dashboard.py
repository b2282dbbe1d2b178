"""One document for each attraction, with all that its page in a dashboard shows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Months and words that a document holds at most.
MONTHS, WORDS = 36, 50
EMPTY = {
    "months": "array<string>", "counts": "array<bigint>",
    "aspects": "array<struct<aspect_name:string,score:decimal(3,2),comment_count:int,positive_ratio:decimal(5,2),keywords:string>>",
    "words": "array<struct<word:string,frequency:bigint,sentiment:int>>",
}


def _first(rows: DataFrame, n: int, order: list[Column]) -> DataFrame:
    """The first ``n`` rows of each attraction, numbered by ``place``. Only they are ever collected."""
    return rows.withColumn("place", F.row_number().over(Window.partitionBy("scenic_id").orderBy(*order))).where(F.col("place") <= n)


def _list(name: str, *columns: str) -> Column:
    """The rows of an attraction as a list of structs, by place."""
    rows = F.sort_array(F.collect_list(F.struct("place", F.struct(*columns).alias("row"))))
    return F.transform(rows, lambda r: r["row"]).alias(name)


def attraction_documents(spots: DataFrame, facts: DataFrame, aspects: DataFrame, words: DataFrame) -> DataFrame:
    """A row for each attraction: ``scenic_id``, ``scenic_name``, the latest ``months`` with reviews and
    their ``counts``, both in order of time, its ``aspects`` by name, and its most frequent ``words``.

    ``aspects`` and ``words`` are the attractions' rows over all time. What an attraction lacks is an
    empty list. Reviews of unknown attractions don't count.
    """
    by_month = facts.groupBy("scenic_id", F.date_format("comment_time", "yyyy-MM").alias("month")).agg(F.count("*").alias("n"))
    months = _first(by_month, MONTHS, [F.desc("month")]).groupBy("scenic_id").agg(_list("trend", "month", "n")) \
        .select("scenic_id", F.reverse("trend.month").alias("months"), F.reverse("trend.n").alias("counts"))
    # There are as many aspects as the lexicon has.
    scores = aspects.withColumn("place", F.col("aspect_name")).groupBy("scenic_id").agg(
        _list("aspects", "aspect_name", "score", "comment_count", "positive_ratio", "keywords"))
    clouds = _first(words, WORDS, [F.desc("frequency"), F.col("word")]).groupBy("scenic_id").agg(_list("words", "word", "frequency", "sentiment"))
    whole = spots.select("scenic_id", "scenic_name")
    for part in (months, scores, clouds):
        whole = whole.join(part, "scenic_id", "left")
    return whole.select("scenic_id", "scenic_name", *[F.coalesce(c, F.array().cast(t)).cast(t).alias(c) for c, t in EMPTY.items()])
