"""Destination summaries over the keyed feed tables.

Each summary is one grouping aggregate with exact, half-up rounded means. Totals that don't fit
into 64 bits are NULL; no single value can make a summary fail.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripscope.functions.lexicons import SCRIPT_RUN_STOPWORDS
from tripscope.functions.numbers import column_mean, ratio_half_up

# Fragments that mark a crawled "city" as a link, a guide title or a placeholder.
BLOCKED_CITY_FRAGMENTS = ("http", "攻略", "简介", "Unknown")
VALID_CITY_PATTERN = "\\A[\\x{4e00}-\\x{9fa5}A-Za-z]{2,10}\\z"
# Whole numbers are summed in this type.
WIDE = "decimal(38,0)"
CHINESE_RUN = "[\\x{4e00}-\\x{9fa5}]+"


def valid_city_names(df: DataFrame, col: str = "city",
                     blocked: tuple[str, ...] = BLOCKED_CITY_FRAGMENTS) -> DataFrame:
    """Keep names of 2-10 characters, each a CJK ideograph (U+4E00-U+9FA5) or an
    ASCII letter, containing none of the blocked fragments."""
    c = F.col(col)
    ok = c.rlike(VALID_CITY_PATTERN)
    for fragment in blocked:
        ok = ok & ~c.contains(fragment)
    return df.where(ok)


def filter_labels(df: DataFrame, col: str, min_len: int, max_len: int, exclude: tuple[str, ...]) -> DataFrame:
    """Keep rows whose label length lies in [min_len, max_len] and is not excluded."""
    c = F.col(col)
    return df.where(F.length(c).between(min_len, max_len) & ~c.isin(*exclude))


def country_stats(city_ranks: DataFrame) -> DataFrame:
    """Per country with a valid city: the most visited valid city (ties to the
    smaller name), total visitors and mean visitors rounded to a whole number.

    One aggregate: the leader is ``min(struct(-visitors, city))``, so no window
    and no join back to the totals."""
    valid = valid_city_names(city_ranks)
    return valid.groupBy("country").agg(
        F.min(F.struct((-F.col("visitors")).alias("v"), F.col("city").alias("c"))).alias("_top"),
        F.sum(F.col("visitors").cast(WIDE)).alias("total_visitors"),
        F.count(F.lit(1)).alias("_n"),
    ).select(
        "country",
        F.col("_top.c").alias("top_city"),
        F.col("total_visitors").try_cast("long").alias("total_visitors"),
        ratio_half_up(F.col("total_visitors"), F.col("_n"), 0).alias("avg_city_heat"),
    )


def hotel_stats(hotels_exact: DataFrame) -> DataFrame:
    """Per region (at most 9 characters, not ``Unknown``): mean price (2 places),
    mean score (1 place) and hotel count. Zeros from unreadable values count."""
    kept = hotels_exact.where((F.length("region") <= 9) & (F.col("region") != "Unknown"))
    return kept.groupBy("region").agg(
        column_mean(F.col("price"), F.count(F.lit(1)), 2).alias("avg_price"),
        column_mean(F.col("score"), F.count(F.lit(1)), 1).alias("avg_score"),
        F.count(F.lit(1)).alias("hotel_count"),
    )


def city_attraction_stats(merged_exact: DataFrame) -> DataFrame:
    """Per city (2-7 characters, not 未知) of the merged attraction table, missing
    measures read as 0: attraction count, mean score (1 place), mean ticket
    price (2 places), total sales and total guides."""
    zero = F.lit(0)
    rows = filter_labels(merged_exact, "city", 2, 7, ("未知",)).select(
        "city",
        F.coalesce("score", zero.cast("decimal(38,8)")).alias("score"),
        F.coalesce("price", zero.cast("decimal(38,8)")).alias("price"),
        F.coalesce("sales", zero.cast("long")).alias("sales"),
        F.coalesce("strategies", zero.cast("long")).alias("strategies"),
    )
    n = F.count(F.lit(1))
    return rows.groupBy("city").agg(
        n.alias("spot_count"),
        column_mean(F.col("score"), n, 1).alias("avg_score"),
        column_mean(F.col("price"), n, 2).alias("avg_price"),
        F.sum(F.col("sales").cast(WIDE)).try_cast("long").alias("total_sales"),
        F.sum(F.col("strategies").cast(WIDE)).try_cast("long").alias("total_strategies"),
    )


def travel_consumption(notes_exact: DataFrame) -> DataFrame:
    """Per destination (2-9 characters, not 未知; ``Unknown`` stays): mean cost
    (2 places), mean days (1 place) and note count, repeats included."""
    kept = filter_labels(notes_exact, "destination", 2, 9, ("未知",))
    n = F.count(F.lit(1))
    return kept.groupBy("destination").agg(
        column_mean(F.col("cost"), n, 2).alias("avg_cost"),
        column_mean(F.col("days"), n, 1).alias("avg_days"),
        n.alias("note_count"),
    )


def script_runs(texts: DataFrame, text_col: str = "content", min_len: int = 2, max_len: int = 4,
                stopwords: tuple[str, ...] = SCRIPT_RUN_STOPWORDS, char_class: str = CHINESE_RUN) -> DataFrame:
    """Every maximal run of ``char_class`` characters whose length is within
    [min_len, max_len] and which is not a stop word, as ``(pos, keyword)`` per
    text; longer runs are dropped, not cut."""
    runs = F.regexp_extract_all(F.col(text_col), F.lit(char_class), 0)
    stop = F.array(*[F.lit(w) for w in stopwords]) if stopwords else F.array().cast("array<string>")
    kept = F.filter(runs, lambda r: (F.length(r) >= min_len) & (F.length(r) <= max_len)
                    & ~F.array_contains(stop, r))
    return texts.select(text_col, F.posexplode(kept).alias("pos", "keyword"))


def script_run_counts(comments: DataFrame) -> DataFrame:
    """``keyword`` and ``cnt`` of all script runs in the comment texts."""
    return script_runs(comments).groupBy("keyword").agg(F.count(F.lit(1)).alias("cnt"))


def global_word_cloud(comments: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` most frequent script runs over all comment texts, ties to the
    smaller keyword. Frequent words combine map-side before the shuffle and the
    top-k is taken per partition before the final merge."""
    return script_run_counts(comments).orderBy(F.desc("cnt"), "keyword").limit(k)


def approx_word_cloud(comments: DataFrame, k: int = 100, tolerance: float = 0.01, tracked: int = 100_000) -> DataFrame:
    """About the ``k`` most frequent script runs with counts that are off by at most ``tolerance``.

    Each task keeps a summary of at most ``tracked`` words, however many there are, and only these
    summaries are merged. Their error is a share of all words, so where counts are too flat for the
    tolerance, all words are counted after all."""
    runs = script_runs(comments).select("keyword")
    found = runs.agg(F.call_function("approx_top_k", F.col("keyword"), F.lit(k), F.lit(tracked)).alias("top"),
                     F.count("keyword").alias("total")).first()
    rows = [(item["item"], item["count"]) for item in found["top"] or []]
    # A summary of m counters errs by at most 3.5 / m of the total, and leaves out words within that error.
    error = 3.5 * found["total"] / tracked
    least = min(count for _, count in rows) if len(rows) == k else 0
    if 2 * error > tolerance * least:
        return global_word_cloud(comments, k)
    return comments.sparkSession.createDataFrame(rows, "keyword string, cnt long")
