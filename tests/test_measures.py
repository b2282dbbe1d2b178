"""Destination summaries from numbers with units, and attractions from stored cells."""

from __future__ import annotations

import datetime as dt
import os
import re
from collections import defaultdict
from fractions import Fraction

import duckdb
import pytest

from tripscope.operators import measures
from tripscope.plans import destinations, keyed


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def rows(folder, table, columns):
    return duckdb.sql(f"SELECT {columns} FROM '{folder}/{table}.parquet'").fetchall()


def meant(text, star=False):
    """The first number of a text, as a fraction."""
    plain = (text or "").replace(",", "")
    found = re.search(r"(-?)(?<![0-9.])([0-9][0-9.]*)(万?)", plain)
    if not found:
        return Fraction(0) if "免费" in plain else None
    if found[2].count(".") > 1:
        return None
    value = Fraction(found[2].rstrip(".")) * (10000 if found[3] else 1) * (-1 if found[1] else 1)
    return value / 20 if star and "width" in text else value


def half_up(value):
    scaled = abs(value) * 100 + Fraction(1, 2)
    return float(int(scaled)) / 100 * (-1 if value < 0 else 1)


def plain_summaries(folder):
    latest, numbers = {}, defaultdict(list)

    def crawl(summary, label, name, time, **texts):
        for measure, text in texts.items():
            value = meant(text, measure == "score")
            key = (summary, label, name, measure)
            order = (time, value is not None, value or 0)
            if key not in latest or order > latest[key][0]:
                latest[key] = (order, value)

    for country, city, people, time in rows(folder, "city_rank_feed", "country, city, peopleNum, crawled_at"):
        if city and re.fullmatch("[一-龥A-Za-z]{2,10}", city) and not re.search("http|攻略|简介|Unknown", city):
            crawl("global", country, city, time, visitors=people)
    for region, title, price, score, time in rows(folder, "hotel_feed", "region, title, price, score, crawled_at"):
        if title is not None and region not in (None, "Unknown") and len(region) <= 9:
            crawl("hotel", region, title, time, price=price, score=score)
    for table, columns, names in (
            ("attraction_feed", "city, spot_name, crawled_at, star", ["score"]),
            ("ticket_feed", "region, ticket_name, crawled_at, ticket_price, sold_count", ["price", "sales"]),
            ("guide_feed", "city_name, spot_name, crawled_at, guide_count", ["strategies"])):
        for city, name, time, *texts in rows(folder, table, columns):
            if name is not None and city not in (None, "未知") and 2 <= len(city) <= 7:
                crawl("scenic", city, name, time, **dict(zip(names, texts)))
                for measure in measures.ATTRACTION_MEASURES:
                    numbers["scenic", city, measure]
    for (summary, label, _, measure), (_, value) in latest.items():
        numbers[summary, label, measure].append(value)
    for title, place, cost, days in rows(folder, "note_feed", "title, destination, cost_per_person, trip_days"):
        place = place if place is not None else "Unknown"
        if title is not None and place != "未知" and 2 <= len(place) <= 9:
            numbers["consumption", place, "cost"].append(meant(cost))
            numbers["consumption", place, "days"].append(meant(days))
    result = {}
    for key, values in numbers.items():
        known = [v for v in values if v is not None]
        parts = 1 if key[2] in measures.TOTALS else len(known)
        result[key] = (len(known), half_up(sum(known) / parts) if known else None)
    return result


def test_measures_equal_a_plain_count(spark, folder):
    got = destinations.unit_aware_summaries(spark, folder).collect()
    want = plain_summaries(folder)
    assert len(got) == len(want) > 100
    assert {(r.summary, r.label, r.measure): (r.known, r.value) for r in got} == want


def test_units_signs_and_huge_numbers(spark):
    time = dt.datetime(2025, 1, 1)
    ranks = spark.createDataFrame(
        [("A", "Rome", "1.2万人去过", time), ("A", "Pisa", "1,200", time), ("A", "Bari", "many", time), ("B", "Oslo", None, time),
         ("C", "Bonn", "9" * 40, time), ("C", "Kiel", "1", time), ("D", "Lyon", "5", time), ("D", "Lyon", "-3", time + dt.timedelta(1))],
        "country string, city string, peopleNum string, crawled_at timestamp_ntz")
    none = {"hotels": "title string, region string, price string, score string, crawled_at timestamp_ntz",
            "attractions": "city string, spot_name string, star string, crawled_at timestamp_ntz",
            "tickets": "region string, ticket_name string, ticket_price string, sold_count string, crawled_at timestamp_ntz",
            "guides": "city_name string, spot_name string, guide_count string, crawled_at timestamp_ntz"}
    notes = spark.createDataFrame([("t", "Rome", "免费", "3.5天"), ("t", "Rome", "-0.01", "1.2.3")],
                                  "title string, destination string, cost_per_person string, trip_days string")
    got = measures.measured_summaries(ranks, notes=notes, **{k: spark.createDataFrame([], v) for k, v in none.items()})
    assert {(r.label, r.measure): (r.known, r.value) for r in got.collect()} == {
        ("A", "visitors"): (2, 13200.0), ("B", "visitors"): (0, None), ("C", "visitors"): (2, 1e40), ("D", "visitors"): (1, -3.0),
        ("Rome", "cost"): (2, -0.01), ("Rome", "days"): (1, 3.5)}


def plain_attractions(folder):
    cells = defaultdict(dict)
    for table, (place, name, columns) in keyed.ATTRACTION_FEEDS.items():
        for where, what, time, *texts in rows(folder, table, ", ".join([place, name, "crawled_at", *columns])):
            if what is not None:
                own = cells[("未知" if where is None else where) + "_" + what]
                for column, text in zip(columns, texts):
                    own[column] = max(own.get(column, (time, "")), (time, text or ""))

    def number(text, keep, kind):
        try:
            return kind(re.sub(f"[^{keep}]", "", text))
        except ValueError:
            return kind(0)

    result = {}
    for key, own in cells.items():
        text = {c: own[c][1] if c in own else "" for c in ("city", "star", "ticket_price", "sold_count", "guide_count")}
        city = text["city"].strip("".join(map(chr, range(33)))) or "未知"
        whole = [number(text[c], "0-9", int) for c in ("sold_count", "guide_count")]
        star = number(text["star"], "0-9", float) / 20 if "width" in text["star"] else number(text["star"], "0-9.", float)
        result[key] = (key.split("_")[0] if city == "未知" else city, star, number(text["ticket_price"], "0-9.", float),
                       *[n if n < 2 ** 63 else 0 for n in whole])
    return result


def test_stored_attractions_equal_a_plain_load(spark, folder):
    got = keyed.stored_attraction_load(spark, folder).collect()
    want = plain_attractions(folder)
    assert len(got) == len(want) > 100
    assert {r.rowkey: tuple(r)[1:] for r in got} == want


def test_repairs_of_stored_cells(spark):
    cells = spark.createDataFrame(
        [("Rome_Old_Gate", "attraction_feed", "city", "\t 未知\n", 1), ("Rome_Old_Gate", "attraction_feed", "star", "width:90%", 1),
         ("Rome_Old_Gate", "ticket_feed", "sold_count", "9" * 30, 1), ("Pisa_Tower", "attraction_feed", "city", " Lucca ", 2),
         ("Pisa_Tower", "attraction_feed", "city", "Pisa", 1), ("Pisa_Tower", "attraction_feed", "star", "4.123456789", 1),
         ("Pisa_Tower", "ticket_feed", "ticket_price", "1.2.3", 1)],
        "rowkey string, family string, qualifier string, value string, version int")
    assert {tuple(r) for r in keyed.stored_attractions(cells).collect()} == {
        ("Rome_Old_Gate", "Rome", 4.5, 0.0, 0, 0), ("Pisa_Tower", "Lucca", 4.123456789, 0.0, 0, 0)}
