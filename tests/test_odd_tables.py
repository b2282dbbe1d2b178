"""Every query with a SQL statement, checked on the small tables with NULLs,
repeated rows and repeated keys."""

from __future__ import annotations

import pytest

from tests.oracle import assert_same
from tripscope.plans import destinations, keyed, lookups, reviews
from tripscope.plans import destinations_sql as dsql
from tripscope.plans import keyed_sql as ksql
from tripscope.plans import lookups_sql as lsql
from tripscope.plans import reviews_sql as rsql

CASES = [
    (reviews.review_feed_quarantine, rsql.QUARANTINED_REVIEWS_SQL),
    (reviews.review_rating_reports, rsql.RATING_REPORTS_SQL),
    (reviews.duplicate_review_removal, rsql.DISTINCT_REVIEWS_SQL),
    (reviews.attraction_dimension_build, rsql.ATTRACTION_DIMENSION_SQL),
    (reviews.attach_attraction_ids, rsql.ATTACHED_ATTRACTION_IDS_SQL),
    (reviews.match_known_attractions, rsql.KNOWN_ATTRACTION_MATCHES_SQL),
    (reviews.review_parse_audit, rsql.PARSE_AUDIT_SQL),
    (reviews.attraction_star_distribution, rsql.ATTRACTION_STAR_DISTRIBUTION_SQL),
    (destinations.city_rank_load, dsql.CITY_RANKS_SQL),
    (destinations.hotel_load, dsql.HOTELS_SQL),
    (destinations.attraction_sources_merge, dsql.ATTRACTION_SOURCES_SQL),
    (destinations.comment_load, dsql.COMMENTS_SQL),
    (destinations.travel_note_load, dsql.NOTES_SQL),
    (destinations.destination_consumption, dsql.TRAVEL_CONSUMPTION_SQL),
    (destinations.global_word_cloud, dsql.GLOBAL_WORD_CLOUD_SQL),
    (lookups.regional_ranking, lsql.REGIONAL_RANKING_SQL),
    (lookups.country_overview, lsql.COUNTRY_OVERVIEW_SQL),
    (lookups.city_leaderboard, lsql.CITY_LEADERBOARD_SQL),
    (lookups.city_rerank, lsql.CITY_RERANK_SQL),
    (lookups.hotel_leaderboard, lsql.HOTEL_LEADERBOARD_SQL),
    (lookups.destination_leaderboard, lsql.DESTINATION_LEADERBOARD_SQL),
    (lookups.federated_search, lsql.FEDERATED_SEARCH_SQL),
    (lookups.attraction_trend_months, lsql.ATTRACTION_TREND_SQL),
    (lookups.attach_geography, lsql.GEOGRAPHY_SQL),
    (lookups.table_profile, lsql.TABLE_PROFILE_SQL),
    (lookups.province_monthly_reviews, lsql.PROVINCE_MONTHLY_SQL),
    (keyed.rows_to_cells, ksql.HOTEL_CELLS_SQL),
    (keyed.cells_to_rows, ksql.RAW_CELLS_TO_ROWS_SQL),
    (keyed.keyed_upsert, ksql.HOTEL_UPSERT_SQL),
    (keyed.dimension_from_key, ksql.REGION_FROM_KEY_SQL),
]


@pytest.mark.parametrize("fn, statement", CASES, ids=[fn.__name__ for fn, _ in CASES])
def test_odd(spark, data_root, fn, statement):
    odd = f"{data_root}/odd"
    assert_same(fn(spark, odd), odd, statement)


def test_odd_cleaning(spark, data_root):
    odd = f"{data_root}/odd"
    assert_same(reviews.review_feed_cleaning(spark, odd).drop("rowkey"), odd, rsql.CLEAN_REVIEWS_SQL)
