"""Readers and writers: round trips through files the tests write themselves."""

from __future__ import annotations

import datetime as dt
import gzip
import os

import pytest
from pyspark.sql import functions as F

from tripscope.plans import reviews as review_plan
from tripscope.sources import files
from tripscope.sources.tables import MissingColumnsError


def write(path, text, encoding="utf-8"):
    with open(path, "w", encoding=encoding, newline="") as f:
        f.write(text)


def test_header_csv_with_bom_and_chinese_names(spark, out_dir):
    path = os.path.join(out_dir, "hotels.csv")
    # made-up hotel rows with Chinese headers and a byte-order mark
    write(path, "﻿标题,地区,价格\n东星酒店,西区,¥288\n")
    df = files.read_header_csv(spark, path, ["标题", "地区"])
    assert df.columns == ["标题", "地区", "价格"]
    assert df.first()["价格"] == "¥288"
    with pytest.raises(MissingColumnsError):
        files.read_header_csv(spark, path, ["评分"])


def test_multiline_csv(spark, out_dir):
    path = os.path.join(out_dir, "comments.csv")
    # made-up comments: one spans two lines, one has doubled quotes
    write(path, 'user,comment\na,"first line\nsecond line"\nb,"say ""hi"", ok"\n')
    rows = files.read_multiline_csv(spark, path, ["comment"]).orderBy("user").collect()
    assert [r["comment"] for r in rows] == ["first line\nsecond line", 'say "hi", ok']


def test_review_tsv_round_trip(spark, sf_dir, out_dir):
    clean = review_plan.review_feed_cleaning(spark, sf_dir)
    path = os.path.join(out_dir, "reviews_tsv")
    files.write_bulk_tsv(review_plan.review_bulk_rows(clean), path, files.REVIEW_TSV_COLUMNS)
    back = files.read_review_tsv(spark, path)
    assert back.count() == clean.count()
    flat = clean.withColumn("comment", F.translate("comment", "\t\r\n", "   ")) \
                .withColumn("scenic_name", F.translate("scenic_name", "\t\r\n", "   ")) \
                .withColumn("year", F.col("year").cast("int")).withColumn("day", F.col("day").cast("int"))
    assert dict(back.dtypes)["year"] == dict(back.dtypes)["day"] == "int"
    assert back.exceptAll(flat).count() == 0


def test_report_csv_overwrites(spark, out_dir):
    path = os.path.join(out_dir, "report")
    files.write_report_csv(spark.createDataFrame([("a", 1)], "k string, v long"), path, single_file=True)
    files.write_report_csv(spark.createDataFrame([("b", 2), ("c", 3)], "k string, v long"), path)
    back = spark.read.option("header", True).csv(path)
    assert sorted(r["k"] for r in back.collect()) == ["b", "c"]


def test_tagged_files_skip_missing(spark, out_dir):
    write(os.path.join(out_dir, "jp.csv"), "city,peopleNum\n大阪,10人去过\n")
    write(os.path.join(out_dir, "fr.csv"), "city,peopleNum\nParis,20人去过\n")
    packed = gzip.compress("".join(f"city{i * i},{i}\n" for i in range(50_000)).encode())
    with open(os.path.join(out_dir, "us.csv.gz"), "wb") as f:
        f.write(packed[:len(packed) // 2])  # deliberately cut short
    df, skipped = files.read_tagged_files(spark, {
        "日本": os.path.join(out_dir, "jp.csv"), "法国": os.path.join(out_dir, "fr.csv"),
        "英国": os.path.join(out_dir, "missing.csv"), "美国": os.path.join(out_dir, "us.csv.gz")}, "country", ["city"])
    assert skipped == [os.path.join(out_dir, "missing.csv"), os.path.join(out_dir, "us.csv.gz")]
    assert sorted((r["country"], r["city"]) for r in df.collect()) == [("日本", "大阪"), ("法国", "Paris")]


def test_bulk_lines_flatten_breaks(spark):
    df = spark.createDataFrame([("k1", "a\tb\nc", None, dt.date(2024, 1, 2))], "k string, t string, n string, d date")
    line = files.bulk_lines(df, ["k", "t", "n", "d"]).first()["value"]
    assert line == "k1\ta b c\t\t2024-01-02"
