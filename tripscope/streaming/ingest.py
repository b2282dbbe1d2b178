"""Streaming ingest of crawled reviews and stored pages.

Exactly-once comes from Spark's file sink: a micro-batch's files become
visible only when the batch is committed to the sink's metadata log, and the
checkpoint records which input files each batch consumed. A job stopped at any
point resumes from the last committed batch; readers of the output folder see
committed batches only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tripscope.operators import extract, reviews
from tripscope.operators.relate import latest_per_key

REVIEW_FEED_SCHEMA = T.StructType([
    T.StructField("spot_name", T.StringType()),
    T.StructField("review_time", T.StringType()),
    T.StructField("star", T.StringType()),
    T.StructField("review_text", T.StringType()),
])

PAGE_STORE_SCHEMA = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("page_kind", T.StringType()),
    T.StructField("scenic_name", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("city_en", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])


#: Files that a micro-batch takes at most, so that a backlog is worked off in batches of bounded size.
FILES_PER_BATCH = 1000


def _source(spark: SparkSession, landing_dir: str, schema: T.StructType, max_files_per_trigger: int) -> DataFrame:
    return (spark.readStream.schema(schema)
            .option("maxFilesPerTrigger", max_files_per_trigger)
            .parquet(landing_dir))


def _start(df: DataFrame, out_dir: str, checkpoint_dir: str, available_now: bool,
           processing_time: str | None) -> StreamingQuery:
    writer = (df.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else \
        writer.trigger(processingTime=processing_time or "0 seconds")
    return writer.start(out_dir)


def clean_review_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int = FILES_PER_BATCH) -> DataFrame:
    """Clean reviews from review-feed files as they land (same rules and row
    keys as the batch cleaner)."""
    feed = _source(spark, landing_dir, REVIEW_FEED_SCHEMA, max_files_per_trigger)
    return reviews.clean_reviews(reviews.feed_as_raw_reviews(feed))


def start_review_ingest(spark: SparkSession, landing_dir: str, table_dir: str, checkpoint_dir: str,
                        available_now: bool = True, processing_time: str | None = None,
                        max_files_per_trigger: int = FILES_PER_BATCH) -> StreamingQuery:
    """Start appending clean reviews of newly landed feed files to ``table_dir``.

    With ``available_now`` the query processes what has landed, in batches of
    ``max_files_per_trigger`` files, and stops; otherwise it keeps running on a
    processing-time trigger until stopped."""
    stream = clean_review_stream(spark, landing_dir, max_files_per_trigger)
    return _start(stream, table_dir, checkpoint_dir, available_now, processing_time)


def run_review_ingest(spark: SparkSession, landing_dir: str, table_dir: str, checkpoint_dir: str,
                      max_files_per_trigger: int = FILES_PER_BATCH) -> None:
    """Ingest everything that has landed, then return."""
    start_review_ingest(spark, landing_dir, table_dir, checkpoint_dir, True, None,
                        max_files_per_trigger).awaitTermination()


def page_review_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int = FILES_PER_BATCH) -> DataFrame:
    """Review items extracted from stored-page files as they land."""
    pages = _source(spark, landing_dir, PAGE_STORE_SCHEMA, max_files_per_trigger)
    return extract.extract_reviews(pages)


def start_page_review_extraction(spark: SparkSession, landing_dir: str, table_dir: str, checkpoint_dir: str,
                                 available_now: bool = True, processing_time: str | None = None,
                                 max_files_per_trigger: int = FILES_PER_BATCH) -> StreamingQuery:
    """Start appending review items of newly landed page files to ``table_dir``."""
    stream = page_review_stream(spark, landing_dir, max_files_per_trigger)
    return _start(stream, table_dir, checkpoint_dir, available_now, processing_time)


def run_page_review_extraction(spark: SparkSession, landing_dir: str, table_dir: str, checkpoint_dir: str,
                               max_files_per_trigger: int = FILES_PER_BATCH) -> None:
    start_page_review_extraction(spark, landing_dir, table_dir, checkpoint_dir, True, None,
                                 max_files_per_trigger).awaitTermination()


# ------------------------------------------------------- running month counts

def month_count_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int = FILES_PER_BATCH) -> DataFrame:
    """Running clean-review counts per attraction and month.

    There is deliberately no watermark: a late review for a month long past
    must still update that month, so every (attraction, month) count stays in
    the state store. Its size is bounded by attractions times months, not by
    the number of reviews."""
    clean = clean_review_stream(spark, landing_dir, max_files_per_trigger)
    return (clean.groupBy("scenic_name", F.date_format("comment_time", "yyyy-MM").alias("ym"))
                 .agg(F.count(F.lit(1)).alias("comment_cnt")))


def _write_updates(log_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        # Replaying a batch after a failure overwrites its own partition only.
        (batch.withColumn("batch_id", F.lit(batch_id).cast("long"))
              .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
              .partitionBy("batch_id").parquet(log_dir))
    return write


def start_month_counts(spark: SparkSession, landing_dir: str, log_dir: str, checkpoint_dir: str,
                       available_now: bool = True, processing_time: str | None = None,
                       max_files_per_trigger: int = FILES_PER_BATCH) -> StreamingQuery:
    """Start the running counts. Each micro-batch writes the groups it changed,
    tagged with the batch id, into ``log_dir``; the state lives in the checkpoint."""
    counts = month_count_stream(spark, landing_dir, max_files_per_trigger)
    writer = (counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint_dir)
              .foreachBatch(_write_updates(log_dir)))
    writer = writer.trigger(availableNow=True) if available_now else \
        writer.trigger(processingTime=processing_time or "0 seconds")
    return writer.start()


def run_month_counts(spark: SparkSession, landing_dir: str, log_dir: str, checkpoint_dir: str,
                     max_files_per_trigger: int = FILES_PER_BATCH) -> None:
    start_month_counts(spark, landing_dir, log_dir, checkpoint_dir, True, None,
                       max_files_per_trigger).awaitTermination()


def current_month_counts(spark: SparkSession, log_dir: str, snapshot_path: str | None = None) -> DataFrame:
    """The latest count of every (attraction, month): from the update log, or from
    a snapshot written by :func:`write_month_count_snapshot` plus the log's
    batches committed after it."""
    log = spark.read.parquet(log_dir).select("scenic_name", "ym", "comment_cnt", "batch_id")
    if snapshot_path is not None:
        snapshot = spark.read.parquet(snapshot_path)
        upto = snapshot.agg(F.max("batch_id")).scalar()
        log = snapshot.select("scenic_name", "ym", "comment_cnt", "batch_id").unionByName(
            log.where(F.col("batch_id") > upto))
    latest = latest_per_key(log, ["scenic_name", "ym"], ["batch_id"])
    return latest.select("scenic_name", "ym", F.col("comment_cnt").cast("long").alias("comment_cnt"))


def write_month_count_snapshot(spark: SparkSession, log_dir: str, out_path: str,
                               snapshot_path: str | None = None) -> None:
    """Compact the update log: write the current counts, each with the batch that
    last changed it, to a new snapshot path. Later reads combine this snapshot
    with newer batches only, so old log partitions can be retired."""
    log = spark.read.parquet(log_dir).select("scenic_name", "ym", "comment_cnt", "batch_id")
    if snapshot_path is not None:
        snapshot = spark.read.parquet(snapshot_path)
        upto = snapshot.agg(F.max("batch_id")).scalar()
        log = snapshot.unionByName(log.where(F.col("batch_id") > upto))
    latest_per_key(log, ["scenic_name", "ym"], ["batch_id"]).write.mode("errorifexists").parquet(out_path)
