"""Lookup and review-store jobs written as SQL for DuckDB, used as checks.

Statements use the same default parameters as the Spark jobs."""

from tripscope.plans.destinations_sql import (
    CITY_ATTRACTION_STATS_SQL,
    COUNTRY_STATS_SQL,
    GLOBAL_WORD_CLOUD_SQL,
    HOTEL_STATS_SQL,
    TRAVEL_CONSUMPTION_SQL,
)


def _half_up(num: str, den: str, places: int) -> str:
    scale = 10 ** places
    return (f"(CASE WHEN {den} > 0 THEN sign({num}) * "
            f"((abs({num})::HUGEINT * {2 * scale} + {den}) // (2 * {den}))::DOUBLE / {scale} END)")


_SPOT = "scenic_id, scenic_name, city_id, category, avg_price, avg_score, review_count, address"

HOT_ATTRACTIONS_SQL = f"""
SELECT (row_number() OVER (ORDER BY review_count DESC NULLS LAST, scenic_id))::INTEGER AS rank, {_SPOT}
FROM scenic_spot ORDER BY review_count DESC NULLS LAST, scenic_id LIMIT 10
"""

REGIONAL_RANKING_SQL = f"""
SELECT (row_number() OVER (ORDER BY avg_price DESC NULLS LAST, scenic_id))::INTEGER AS rank, {_SPOT}
FROM scenic_spot WHERE city_id = 1
"""

COUNTRY_OVERVIEW_SQL = f"""
SELECT (row_number() OVER (ORDER BY country COLLATE "C"))::INTEGER AS rank, *
FROM ({COUNTRY_STATS_SQL}) ORDER BY country COLLATE "C" LIMIT 10
"""

CITY_LEADERBOARD_SQL = f"""
WITH j AS (
  SELECT s.city, c.city_id, s.spot_count, s.avg_score, s.avg_price, s.total_sales, s.total_strategies
  FROM ({CITY_ATTRACTION_STATS_SQL}) s LEFT JOIN city c ON c.city_name = s.city
)
SELECT (row_number() OVER (ORDER BY total_sales DESC, city COLLATE "C", city_id NULLS LAST))::INTEGER AS rank, *
FROM j ORDER BY total_sales DESC, city COLLATE "C", city_id NULLS LAST LIMIT 20
"""

CITY_RERANK_SQL = f"""
WITH l AS (SELECT * EXCLUDE (rank) FROM ({CITY_LEADERBOARD_SQL}))
SELECT (row_number() OVER (ORDER BY avg_score DESC, city COLLATE "C", city_id NULLS LAST))::INTEGER AS rank, *
FROM l ORDER BY avg_score DESC, city COLLATE "C", city_id NULLS LAST LIMIT 15
"""

HOTEL_LEADERBOARD_SQL = f"""
SELECT (row_number() OVER (ORDER BY hotel_count DESC, region COLLATE "C"))::INTEGER AS rank, *
FROM ({HOTEL_STATS_SQL}) ORDER BY hotel_count DESC, region COLLATE "C" LIMIT 20
"""

DESTINATION_LEADERBOARD_SQL = f"""
SELECT (row_number() OVER (ORDER BY note_count DESC, destination COLLATE "C"))::INTEGER AS rank, *
FROM ({TRAVEL_CONSUMPTION_SQL}) ORDER BY note_count DESC, destination COLLATE "C" LIMIT 20
"""

WORD_WEIGHTS_SQL = f"SELECT keyword AS name, cnt AS value FROM ({GLOBAL_WORD_CLOUD_SQL})"

ATTRACTION_SEARCH_SQL = f"""
SELECT {_SPOT} FROM scenic_spot
WHERE coalesce(contains(lower(scenic_name), lower('湖')), false)
   OR coalesce(contains(lower(address), lower('湖')), false)
   OR coalesce(contains(lower(category), lower('湖')), false)
"""

DESTINATION_SEARCH_SQL = f"""
SELECT * FROM ({TRAVEL_CONSUMPTION_SQL}) WHERE contains(lower(destination), lower('湖'))
"""

CITY_SEARCH_SQL = f"SELECT * FROM ({CITY_ATTRACTION_STATS_SQL}) WHERE contains(lower(city), lower('湖'))"

FEDERATED_SEARCH_SQL = f"""
SELECT 1 AS source, scenic_id, scenic_name, city_id, category, avg_price::DOUBLE AS avg_price,
       avg_score::DOUBLE AS avg_score, review_count, address
FROM ({ATTRACTION_SEARCH_SQL})
UNION ALL
SELECT 2, NULL, destination, 999, '热门目的地', avg_cost, 4.5, NULL, NULL FROM ({DESTINATION_SEARCH_SQL})
UNION ALL
SELECT 3, NULL, city, 999, '城市', avg_price, avg_score, NULL, NULL FROM ({CITY_SEARCH_SQL})
"""

ATTRACTION_TREND_SQL = """
SELECT strftime(comment_time, '%Y-%m') AS timeStr, count(*)::BIGINT AS count
FROM review_fact WHERE scenic_id = 1 GROUP BY 1 ORDER BY 1 LIMIT 36
"""

GEOGRAPHY_SQL = """
SELECT r.review_id, r.scenic_id, s.city_id, c.province_id
FROM review_fact r LEFT JOIN scenic_spot s ON r.scenic_id = s.scenic_id
LEFT JOIN city c ON s.city_id = c.city_id
"""

CONSTRAINT_VIOLATIONS_SQL = """
SELECT 'review_fact' AS table_name, 'primary_key' AS rule, 'review_id' AS column_name,
       (SELECT coalesce(sum(n), 0) FROM (SELECT review_id, count(*) n FROM review_fact GROUP BY 1)
        WHERE review_id IS NULL OR n > 1)::BIGINT AS violations
UNION ALL SELECT 'scenic_spot', 'primary_key', 'scenic_id',
       (SELECT coalesce(sum(n), 0) FROM (SELECT scenic_id, count(*) n FROM scenic_spot GROUP BY 1)
        WHERE scenic_id IS NULL OR n > 1)::BIGINT
UNION ALL SELECT 'city', 'primary_key', 'city_id',
       (SELECT coalesce(sum(n), 0) FROM (SELECT city_id, count(*) n FROM city GROUP BY 1)
        WHERE city_id IS NULL OR n > 1)::BIGINT
UNION ALL SELECT 'review_fact', 'not_null', 'scenic_id', count(*) FILTER (WHERE scenic_id IS NULL) FROM review_fact
UNION ALL SELECT 'review_fact', 'not_null', 'comment_time', count(*) FILTER (WHERE comment_time IS NULL) FROM review_fact
UNION ALL SELECT 'review_fact', 'not_null', 'star', count(*) FILTER (WHERE star IS NULL) FROM review_fact
UNION ALL SELECT 'review_fact', 'range', 'star', count(*) FILTER (WHERE star < 1 OR star > 5) FROM review_fact
UNION ALL SELECT 'review_fact', 'enum', 'has_strategy',
       count(*) FILTER (WHERE has_strategy IS NOT NULL AND has_strategy NOT IN (0, 1)) FROM review_fact
UNION ALL SELECT 'scenic_spot', 'not_null', 'scenic_name', count(*) FILTER (WHERE scenic_name IS NULL) FROM scenic_spot
UNION ALL SELECT 'scenic_spot', 'not_null', 'city_id', count(*) FILTER (WHERE city_id IS NULL) FROM scenic_spot
UNION ALL SELECT 'city', 'not_null', 'city_name', count(*) FILTER (WHERE city_name IS NULL) FROM city
UNION ALL SELECT 'city', 'not_null', 'province_id', count(*) FILTER (WHERE province_id IS NULL) FROM city
UNION ALL SELECT 'review_fact', 'foreign_key', 'scenic_id', count(*) FROM review_fact r
  WHERE r.scenic_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM scenic_spot s WHERE s.scenic_id = r.scenic_id)
UNION ALL SELECT 'scenic_spot', 'foreign_key', 'city_id', count(*) FROM scenic_spot s
  WHERE s.city_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM city c WHERE c.city_id = s.city_id)
"""

TABLE_PROFILE_SQL = """
SELECT 'review_fact' AS table_name, count(*)::BIGINT AS row_count, CAST(min(review_id) AS VARCHAR) AS first_key
FROM review_fact
UNION ALL SELECT 'scenic_spot', count(*), CAST(min(scenic_id) AS VARCHAR) FROM scenic_spot
UNION ALL SELECT 'city', count(*), CAST(min(city_id) AS VARCHAR) FROM city
UNION ALL SELECT 'page_store', count(*), CAST(min(page_id) AS VARCHAR) FROM page_store
"""

PROVINCE_MONTHLY_SQL = f"""
SELECT c.province_id, strftime(r.comment_time, '%Y-%m') AS ym, count(*)::BIGINT AS reviews,
       {_half_up('sum(r.star)', 'count(r.star)', 2)} AS avg_star,
       count(DISTINCT r.scenic_id)::BIGINT AS attractions
FROM review_fact r LEFT JOIN scenic_spot s ON r.scenic_id = s.scenic_id
LEFT JOIN city c ON s.city_id = c.city_id
GROUP BY 1, 2
"""

METRICS_REFRESH_SQL = f"""
WITH f AS (
  SELECT scenic_id, count(*) AS n, {_half_up('sum(star)', 'count(star)', 2)} AS score,
         {_half_up('sum(price * 100)::HUGEINT', '(count(price) * 100)', 2)} AS price
  FROM review_fact GROUP BY scenic_id
)
SELECT s.scenic_id, s.scenic_name, s.city_id, s.category,
       coalesce(TRY_CAST(f.price AS DECIMAL(10,2)), s.avg_price) AS avg_price,
       coalesce(TRY_CAST(f.score AS DECIMAL(3,2)), s.avg_score) AS avg_score,
       coalesce(f.n, 0)::INTEGER AS review_count, s.address
FROM scenic_spot s LEFT JOIN f ON s.scenic_id = f.scenic_id
"""
