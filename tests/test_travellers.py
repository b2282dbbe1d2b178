"""Companions, recommendations, city flows, price histories and ticket links against plain versions."""

from __future__ import annotations

import datetime as dt
import os
import re
from collections import Counter, defaultdict
from itertools import combinations, groupby

import duckdb
import pytest

from tripscope.operators import offers, travellers
from tripscope.plans import offers as offer_jobs
from tripscope.plans import travellers as jobs


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def rows(folder, table, columns):
    return duckdb.sql(f"SELECT {columns} FROM '{folder}/{table}.parquet'").fetchall()


def plain_companions(visits, k=10):
    users, shared = defaultdict(set), Counter()
    for user, spot in visits:
        users[user].add(spot)
    for spots in users.values():
        for a, b in combinations(spots, 2):
            shared[a, b] += 1
            shared[b, a] += 1
    travellers = Counter(s for spots in users.values() for s in spots)
    found = defaultdict(list)
    for (a, b), n in shared.items():
        found[a].append((-n, travellers[b], b))
    return users, {(a, rank + 1, b, -n, t) for a, near in found.items() for rank, (n, t, b) in enumerate(sorted(near)[:k])}


def test_companions_and_recommendations(spark, folder):
    visits = [r for r in rows(folder, "review_fact", "user_id, scenic_id") if None not in r]
    users, want = plain_companions(visits)
    assert {tuple(r) for r in jobs.attraction_companions(spark, folder).collect()} == want and want
    near = defaultdict(list)
    for a, _, b, n, _ in want:
        near[a].append((b, n))
    suggested = set()
    for user, spots in users.items():
        scores = Counter()
        for a in spots:
            for b, n in near[a]:
                scores[b] += n
        best = sorted((-n, b) for b, n in scores.items() if b not in spots)[:10]
        suggested |= {(user, rank + 1, b, -n) for rank, (n, b) in enumerate(best)}
    assert {tuple(r) for r in jobs.traveller_recommendations(spark, folder).collect()} == suggested


def test_users_with_many_attractions_are_counted_in_blocks(spark):
    visits = [(1, s) for s in range(90)] + [(u, s % 90) for u in range(2, 40) for s in range(u, u + 3)]
    table = spark.createDataFrame(visits, "user_id long, scenic_id long")
    got = {(r.a, r.b): r.shared for r in travellers.shared_reviewers(table, block=8).collect()}
    users = defaultdict(set)
    for user, spot in visits:
        users[user].add(spot)
    assert got == Counter(pair for spots in users.values() for pair in combinations(sorted(spots), 2))
    assert len(got) == 90 * 89 // 2


def plain_flows(facts, city_of, gap_days=30):
    stops, moves = defaultdict(list), defaultdict(list)
    for review, spot, user, at in facts:
        if user is not None and spot in city_of:
            stops[user].append((at, review, city_of[spot]))
    for user, own in stops.items():
        own.sort()
        for (before, _, a), (at, _, b) in zip(own, own[1:], strict=False):
            if a != b and at - before <= dt.timedelta(days=gap_days):
                moves[a, b].append(user)
    return {(a, b, len(users), len(set(users))) for (a, b), users in moves.items()}


def test_city_flows(spark, folder):
    names = dict(rows(folder, "city", "city_id, city_name"))
    want = plain_flows(rows(folder, "review_fact", "review_id, scenic_id, user_id, comment_time"), dict(rows(folder, "scenic_spot", "scenic_id, city_id")))
    got = [tuple(r) for r in jobs.traveller_city_flows(spark, folder).collect()]
    assert {(r[0], r[1], r[4], r[5]) for r in got} == want and len(got) == len(want) > 0
    assert all(r[2] == names.get(r[0]) and r[3] == names.get(r[1]) for r in got)


def test_one_traveller_with_many_reviews(spark):
    start = dt.datetime(2020, 1, 1)
    facts = [(n, n * 7 % 5, 1, start + dt.timedelta(hours=n * n % 5000)) for n in range(3000)]
    facts += [(5000 + n, n % 5, 2, start + dt.timedelta(days=30 * n, microseconds=n > 2)) for n in range(5)]
    table = spark.createDataFrame(facts, "review_id long, scenic_id long, user_id long, comment_time timestamp_ntz")
    spots = spark.createDataFrame([(s, s % 3) for s in range(4)], "scenic_id long, city_id long")
    got = travellers.city_flows(table, spots, spark.createDataFrame([(0, "零")], "city_id long, city_name string")).collect()
    assert {(r[0], r[1], r[4], r[5]) for r in got} == plain_flows(facts, {s: s % 3 for s in range(4)})


def plain_amount(text):
    found = re.search(r"(-?)(?<![0-9.])([0-9][0-9.]*)(万?)", (text or "").replace(",", ""))
    if not found:
        return 0.0 if text and "免费" in text else None
    return None if found[2].count(".") > 1 else float(found[1] + found[2] + ("e4" if found[3] else ""))


def plain_history(offers):
    crawls = defaultdict(dict)
    for *offer, price, at in offers:
        value = plain_amount(price)
        if offer[2] is not None and value is not None:
            own = crawls[tuple(offer)]
            own[at] = max(value, own.get(at, value))
    found = set()
    for offer, own in crawls.items():
        runs = [list(run) for _, run in groupby(sorted(own.items()), key=lambda c: c[1])]
        for run, after in zip(runs, [*runs[1:], None], strict=True):
            found.add((*offer, run[0][0], after and after[0][0], run[0][1], len(run)))
    return found


def test_price_history(spark, folder):
    offered = [("hotel", *r) for r in rows(folder, "hotel_feed", "region, title, price, crawled_at")]
    offered += [("ticket", *r) for r in rows(folder, "ticket_feed", "region, ticket_name, ticket_price, crawled_at")]
    got = [tuple(r) for r in offer_jobs.price_history(spark, folder).collect()]
    want = plain_history(offered)
    assert set(got) == want and len(got) == len(want) > 0


def test_price_history_of_one_offer_with_many_crawls(spark):
    start = dt.datetime(2024, 11, 1)
    offered = [("hotel", None, "大酒店", price, start + dt.timedelta(minutes=37 * n)) for n in range(2000)
               for price in {0: ["¥88", "¥90"], 1: ["¥90起"], 2: ["暂无"]}.get(n // 5 % 7, ["1,200.50", None])]
    offered += [("ticket", "京", "塔", price, start + dt.timedelta(days=n)) for n, price in enumerate(["免费", "0", "-1", "1.2万", "12000", "1.2.3", "x.5"])]
    table = spark.createDataFrame(offered, "kind string, region string, name string, price string, crawled_at timestamp_ntz")
    got = [tuple(r) for r in offers.price_history(table).collect()]
    assert set(got) == plain_history(offered) and len(got) == len(set(got))


def test_ticket_links(spark, folder, out_dir):
    cities = dict(rows(folder, "city", "city_id, city_name"))
    named = defaultdict(dict)
    for spot, name, city in rows(folder, "scenic_spot", "scenic_id, scenic_name, city_id"):
        if name and cities.get(city) is not None:
            named[cities[city]][name] = max(spot, named[cities[city]].get(name, spot))
    want = set()
    for region, ticket in set(rows(folder, "ticket_feed", "region, ticket_name")):
        if ticket is not None:
            fits = [n for n in named.get(region, ()) if ticket.startswith(n)]
            best = max(fits, key=len, default=None)
            want.add((region, ticket, best and named[region][best], None if best is None else ticket[len(best):]))
    got = [tuple(r) for r in offer_jobs.ticket_attraction_links(spark, folder).collect()]
    assert set(got) == want and len(got) == len(want) and any(r[3] for r in want)
    assert offer_jobs.run_ticket_attraction_links(spark, folder, f"{out_dir}/links") == sum(r[2] is None for r in want)


def test_ticket_links_without_attractions(spark):
    tickets = spark.createDataFrame([("京", "塔门票"), ("京", ""), (None, "塔"), ("京", None)], "region string, ticket_name string")
    none = spark.createDataFrame([], "region string, scenic_name string, scenic_id long")
    assert {tuple(r) for r in offers.ticket_links(tickets, none).collect()} == {("京", "塔门票", None, None), ("京", "", None, None), (None, "塔", None, None)}


def test_numbers_of_reviewers_are_joined_to_visits_not_to_pairs(spark):
    facts = spark.createDataFrame([(1, 7), (1, 8), (2, 7), (2, 8), (2, 9), (3, 9)], "user_id long, scenic_id long")
    found = travellers.companions(facts)
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Generate") < plan.index("Join")
    assert {tuple(r) for r in found.collect()} == {(7, 1, 8, 2, 2), (7, 2, 9, 1, 2), (8, 1, 7, 2, 2), (8, 2, 9, 1, 2), (9, 1, 7, 1, 2), (9, 2, 8, 1, 2)}
