"""Streaming jobs stopped and restarted equal their batch counterparts."""

from __future__ import annotations

import time

from tripscope.operators import reports, reviews
from tripscope.streaming import ingest

# made-up crawl rows, including dirty times, stars, names and texts
FEED = [
    ("A", "2021-06-0509:30:00", "5", "好 风景"), ("A", "2021-06-0509:30:00", "5", "好 风景"),
    ("A", " 2019-01-02\n03:04:05\t", "4.5", "late row"), ("B ", "2021-02-3009:30:00", "3", "bad day"),
    ("B", "2021-07-0100:00:00", "x", "star kept as NULL"), (None, "2021-07-0100:00:00", "1", "no name"),
    ("C", "昨天", "2", "junk time"), ("C", "2020-12-3123:59:59", "0", "   "), ("C", None, "5", "no time"),
    ("D", "2022-03-0408:00:00", "2", "dup\n\"quoted\""), ("D", "2022-03-0408:00:00", "2", "dup\n\"quoted\""),
]


def wait_first_batch(q, timeout=120):
    end = time.time() + timeout
    while time.time() < end and not any(p.get("numInputRows", 0) > 0 for p in q.recentProgress):
        time.sleep(0.2)
    q.stop()


def deliver(spark, landing, rows):
    spark.createDataFrame(rows, "spot_name string, review_time string, star string, review_text string") \
        .coalesce(1).write.mode("append").parquet(landing)


def test_review_ingest_restart(spark, out_dir):
    landing, table, ckpt = f"{out_dir}/landing", f"{out_dir}/table", f"{out_dir}/ckpt"
    for i in range(0, 6, 2):
        deliver(spark, landing, FEED[i:i + 2])
    q = ingest.start_review_ingest(spark, landing, table, ckpt, available_now=False, max_files_per_trigger=1)
    wait_first_batch(q)
    ingest.run_review_ingest(spark, landing, table, ckpt)
    for i in range(6, len(FEED), 2):
        deliver(spark, landing, FEED[i:i + 2])
    ingest.run_review_ingest(spark, landing, table, ckpt)
    ingest.run_review_ingest(spark, landing, table, ckpt)
    got = spark.read.parquet(table)
    want = reviews.clean_reviews(reviews.feed_as_raw_reviews(spark.read.parquet(landing)))
    assert got.count() == want.count() == 7
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_month_counts_restart(spark, out_dir):
    landing, log, ckpt = f"{out_dir}/landing", f"{out_dir}/log", f"{out_dir}/ckpt"
    deliver(spark, landing, FEED[:5])
    q = ingest.start_month_counts(spark, landing, log, ckpt, available_now=False, max_files_per_trigger=1)
    wait_first_batch(q)
    deliver(spark, landing, FEED[5:])
    ingest.run_month_counts(spark, landing, log, ckpt)
    deliver(spark, landing, [("A", "2018-03-0100:00:00", "5", "very late row")])
    ingest.run_month_counts(spark, landing, log, ckpt)
    got = ingest.current_month_counts(spark, log)
    clean = reviews.clean_reviews(reviews.feed_as_raw_reviews(spark.read.parquet(landing)))
    want = reports.rating_reports(clean).where("report = 'attraction_month'").select(
        "scenic_name", "ym", "comment_cnt")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
    assert ("A", "2018-03", 1) in [tuple(r) for r in got.collect()]
    ingest.write_month_count_snapshot(spark, log, f"{out_dir}/snapshot")
    deliver(spark, landing, [("A", "2018-03-0200:00:00", "4", "another late row")])
    ingest.run_month_counts(spark, landing, log, ckpt)
    from_snapshot = ingest.current_month_counts(spark, log, f"{out_dir}/snapshot")
    from_log = ingest.current_month_counts(spark, log)
    assert sorted(map(tuple, from_snapshot.collect())) == sorted(map(tuple, from_log.collect()))
    assert ("A", "2018-03", 2) in [tuple(r) for r in from_snapshot.collect()]
