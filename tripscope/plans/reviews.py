"""Review jobs: crawled review feed -> clean reviews -> rating reports and the
attraction dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripscope.operators import relate, reports, reviews
from tripscope.sources.files import write_bulk_tsv, write_report_csv
from tripscope.session import intermediate_tables
from tripscope.sources.tables import read_table

REVIEW_FEED_COLUMNS = ("spot_name", "review_time", "star", "review_text")


def raw_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """The review feed as raw reviews with stable row ids."""
    feed = read_table(spark, data_dir, "review_feed", REVIEW_FEED_COLUMNS)
    return reviews.feed_as_raw_reviews(feed)


def clean_review_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean keyed review rows of the review feed (see :func:`clean_reviews`)."""
    return reviews.clean_reviews(raw_reviews(spark, data_dir))


def review_feed_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean reviews: rowkey, scenic_name, comment_time, year, month, day, star, comment."""
    return clean_review_rows(spark, data_dir)


def review_feed_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every review feed row cleaning drops, with the reason it was dropped."""
    return reviews.quarantined_reviews(raw_reviews(spark, data_dir))


def review_rating_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four rating reports (attraction, month, attraction_month, star) in one table."""
    return reports.rating_reports(clean_review_rows(spark, data_dir))


def duplicate_review_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per distinct review with the number of crawled copies."""
    return reviews.distinct_reviews(clean_review_rows(spark, data_dir))


def attraction_dimension(clean: DataFrame) -> DataFrame:
    """Attraction dimension from clean reviews: ids 1..n in name order plus stats."""
    stats = reports.attraction_statistics(clean)
    numbered = relate.number_rows(stats, ["scenic_name"], "scenic_id")
    return numbered.select("scenic_id", "scenic_name", "comment_count", "avg_star",
                           "first_comment_time", "last_comment_time")


def attraction_dimension_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attraction dimension built from the clean review feed."""
    return attraction_dimension(clean_review_rows(spark, data_dir))


def rated_reviews_with_ids(clean: DataFrame, dimension: DataFrame) -> DataFrame:
    """Clean reviews with a star, each with the generated id of its name."""
    rated = clean.where(F.col("star").isNotNull())
    ids = dimension.select("scenic_name", "scenic_id")
    return relate.attach_ids_by_name(rated, ids).select(
        "scenic_id", "scenic_name", "comment_time", "star", "comment")


def attach_attraction_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rated clean review with its generated attraction id (NULL if none)."""
    clean = clean_review_rows(spark, data_dir)
    return rated_reviews_with_ids(clean, attraction_dimension(clean))


def known_attraction_matches(clean: DataFrame, spots: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(matched reviews with scenic_id, unmatched review count as one row).

    A name held by several attractions maps to the greatest id."""
    ids = relate.name_to_greatest_id(spots, "scenic_name", "scenic_id")
    matched = relate.attach_ids_by_name(clean, ids, how="inner").select(
        "scenic_id", "scenic_name", "comment_time", "star", "comment")
    misses = clean.join(ids, "scenic_name", "left_anti").agg(F.count(F.lit(1)).alias("unmatched"))
    return matched, misses


def match_known_attractions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean reviews whose name is a known attraction, with that attraction's id."""
    spots = read_table(spark, data_dir, "scenic_spot")
    matched, _ = known_attraction_matches(clean_review_rows(spark, data_dir), spots)
    return matched


def review_bulk_rows(clean: DataFrame) -> DataFrame:
    """Clean reviews in bulk-load file layout: all text, row key first, time as
    ``yyyy-MM-dd HH:mm:ss``, NULL star empty, tabs and line breaks as spaces."""
    def flat(c):
        return F.translate(c, "\t\r\n", "   ")
    return clean.select(
        flat(F.col("rowkey")).alias("rowkey"),
        flat(F.col("scenic_name")).alias("scenic_name"),
        F.col("comment_time").cast("string").alias("comment_time"),
        "year", "month", "day",
        F.coalesce(F.col("star").cast("string"), F.lit("")).alias("star"),
        flat(F.col("comment")).alias("comment"),
    )


def bulk_load_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """The review bulk-load layout as rows, in file column order."""
    return review_bulk_rows(clean_review_rows(spark, data_dir))


def run_review_cleaning(spark: SparkSession, data_dir: str, out_dir: str) -> dict:
    """Clean the review feed and write everything the cleaner produces.

    Writes under ``out_dir``: ``clean`` (Parquet), ``quarantine`` (Parquet, next to
    the clean table), ``audit`` and ``rejected_sample`` (CSV) and ``bulk_reviews``
    (headerless TSV, row key first). Returns the audit counts.
    """
    raw = raw_reviews(spark, data_dir)
    out = out_dir.rstrip("/")
    reviews.clean_reviews(raw).write.mode("overwrite").parquet(f"{out}/clean")
    reviews.quarantined_reviews(raw).write.mode("overwrite").parquet(f"{out}/quarantine")
    audit = reviews.parse_audit(raw)
    write_report_csv(audit, f"{out}/audit", single_file=True)
    write_report_csv(reviews.rejected_sample(raw), f"{out}/rejected_sample", single_file=True)
    clean = spark.read.parquet(f"{out}/clean")
    write_bulk_tsv(review_bulk_rows(clean), f"{out}/bulk_reviews",
                   ["rowkey", "scenic_name", "comment_time", "year", "month", "day", "star", "comment"])
    row = spark.read.option("header", True).csv(f"{out}/audit").first()
    return {"total": int(row["total"]), "parsed": int(row["parsed"]), "unparsed": int(row["unparsed"])}


def run_rating_reports(spark: SparkSession, clean_path: str, out_dir: str,
                       star_attraction: str | None = None) -> None:
    """Write each rating report as its own CSV with a header, replacing earlier
    output, plus the star distribution of one named attraction."""
    clean = spark.read.parquet(clean_path)
    table = reports.rating_reports(clean)
    out = out_dir.rstrip("/")
    layouts = {
        "attraction": ["scenic_name", "comment_cnt", "avg_star"],
        "month": ["ym", "comment_cnt", "avg_star"],
        "attraction_month": ["scenic_name", "ym", "comment_cnt", "avg_star"],
        "star": ["star", "comment_cnt"],
    }
    for name, cols in layouts.items():
        write_report_csv(table.where(F.col("report") == name).select(*cols), f"{out}/{name}")
    if star_attraction is not None:
        write_report_csv(reports.attraction_star_distribution(clean, star_attraction),
                         f"{out}/star_of_attraction", single_file=True)


@intermediate_tables()
def run_attraction_dimension(spark: SparkSession, clean_path: str, out_path: str) -> None:
    """Write the attraction dimension as CSV with a header."""
    write_report_csv(attraction_dimension(spark.read.parquet(clean_path)), out_path)


def review_parse_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: review feed rows in total, with a parsed time, and without."""
    return reviews.parse_audit(raw_reviews(spark, data_dir))


def rejected_review_sample(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """Up to ``n`` review feed rows whose time did not parse, with the stripped time text."""
    return reviews.rejected_sample(raw_reviews(spark, data_dir), n)


def attraction_star_distribution(spark: SparkSession, data_dir: str, scenic_name: str | None = None) -> DataFrame:
    """Star counts of one attraction; by default the one with the most clean
    reviews (ties to the smaller name), chosen inside the plan."""
    clean = clean_review_rows(spark, data_dir)
    if scenic_name is not None:
        picked = clean.where(F.col("scenic_name") == F.lit(scenic_name))
    else:
        top = (clean.groupBy("scenic_name").agg(F.count(F.lit(1)).alias("_n"))
               .orderBy(F.desc("_n"), "scenic_name").limit(1).select("scenic_name"))
        picked = clean.join(top, "scenic_name", "left_semi")
    return picked.groupBy("scenic_name", "star").agg(F.count(F.lit(1)).alias("cnt"))
