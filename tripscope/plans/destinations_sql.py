"""The destination jobs written as SQL for DuckDB, used as independent checks."""


def _half_up(num: str, den: str, places: int) -> str:
    scale = 10 ** places
    return (f"(CASE WHEN {den} > 0 THEN sign({num}) * "
            f"((abs({num})::HUGEINT * {2 * scale} + {den}) // (2 * {den}))::DOUBLE / {scale} END)")


def _dec_mean(col: str, places: int) -> str:
    # exact mean of DECIMAL(38,8) values: work on the scaled integers
    return _half_up(f"sum(({col} * 100000000)::HUGEINT)", "(count(*) * 100000000)", places)


CITY_RANKS_SQL = """
WITH r AS (
  SELECT country, city,
         coalesce(TRY_CAST(replace(peopleNum, '人去过', '') AS BIGINT), 0) AS visitors,
         hotSpot AS hot_spots, crawled_at
  FROM city_rank_feed WHERE city IS NOT NULL
)
SELECT country, city, visitors, hot_spots, crawled_at FROM (
  SELECT *, row_number() OVER (PARTITION BY country, city
                               ORDER BY crawled_at DESC, visitors DESC, hot_spots DESC NULLS LAST) AS rn
  FROM r) WHERE rn = 1
"""

HOTELS_EXACT_SQL = """
WITH h AS (
  SELECT coalesce(region, 'Unknown') AS region, title AS name,
         coalesce(TRY_CAST(replace(price, '¥', '') AS DECIMAL(38,8)), 0) AS price,
         coalesce(TRY_CAST(score AS DECIMAL(38,8)), 0) AS score, crawled_at
  FROM hotel_feed WHERE title IS NOT NULL
)
SELECT region, name, price, score, crawled_at FROM (
  SELECT *, row_number() OVER (PARTITION BY region, name
                               ORDER BY crawled_at DESC, price DESC, score DESC) AS rn
  FROM h) WHERE rn = 1
"""

HOTELS_SQL = f"""
SELECT region, name, price::DOUBLE AS price, score::DOUBLE AS score, crawled_at FROM ({HOTELS_EXACT_SQL})
"""

_DETAILS = """
SELECT city, name, score, lng, lat FROM (
  SELECT *, row_number() OVER (PARTITION BY city, name
                               ORDER BY crawled_at DESC, score DESC, lng DESC NULLS LAST,
                                        lat DESC NULLS LAST) AS rn
  FROM (
    SELECT coalesce(city, '未知') AS city, spot_name AS name,
           CASE WHEN contains(star, 'width') AND regexp_replace(star, '[^0-9]', '', 'g') <> ''
                THEN (CAST(regexp_replace(star, '[^0-9]', '', 'g') AS DECIMAL(38,0)) / 20)::DECIMAL(38,8)
                ELSE 0::DECIMAL(38,8) END AS score,
           TRY_CAST(lng AS DOUBLE) AS lng, TRY_CAST(lat AS DOUBLE) AS lat, crawled_at
    FROM attraction_feed WHERE spot_name IS NOT NULL))
WHERE rn = 1
"""

_SALES = """
SELECT city, name, price, sales FROM (
  SELECT *, row_number() OVER (PARTITION BY city, name ORDER BY crawled_at DESC, sales DESC, price DESC) AS rn
  FROM (
    SELECT coalesce(region, '未知') AS city, ticket_name AS name,
           coalesce(TRY_CAST(regexp_replace(ticket_price, '[^0-9.]', '', 'g') AS DECIMAL(38,8)), 0) AS price,
           coalesce(TRY_CAST(regexp_replace(sold_count, '[^0-9]', '', 'g') AS BIGINT), 0) AS sales,
           crawled_at
    FROM ticket_feed WHERE ticket_name IS NOT NULL))
WHERE rn = 1
"""

_GUIDES = """
SELECT city, name, strategies FROM (
  SELECT *, row_number() OVER (PARTITION BY city, name ORDER BY crawled_at DESC, strategies DESC) AS rn
  FROM (
    SELECT coalesce(city_name, '未知') AS city, spot_name AS name,
           coalesce(TRY_CAST(regexp_replace(guide_count, '[^0-9]', '', 'g') AS BIGINT), 0) AS strategies,
           crawled_at
    FROM guide_feed WHERE spot_name IS NOT NULL))
WHERE rn = 1
"""

ATTRACTION_SOURCES_EXACT_SQL = f"""
SELECT coalesce(d.city, s.city, g.city) AS city, coalesce(d.name, s.name, g.name) AS name,
       d.score, d.lng, d.lat, s.price, s.sales, g.strategies
FROM ({_DETAILS}) d
FULL JOIN ({_SALES}) s ON d.city = s.city AND d.name = s.name
FULL JOIN ({_GUIDES}) g ON coalesce(d.city, s.city) = g.city AND coalesce(d.name, s.name) = g.name
"""

ATTRACTION_SOURCES_SQL = f"""
SELECT city, name, score::DOUBLE AS score, lng, lat, price::DOUBLE AS price, sales, strategies
FROM ({ATTRACTION_SOURCES_EXACT_SQL})
"""

COMMENTS_SQL = """
SELECT 'review_feed' AS source, review_text AS content FROM review_feed WHERE review_text IS NOT NULL
UNION ALL
SELECT 'city_comment_feed', comment FROM city_comment_feed WHERE comment IS NOT NULL
"""

NOTES_EXACT_SQL = """
SELECT title, coalesce(destination, 'Unknown') AS destination,
       coalesce(TRY_CAST(regexp_replace(cost_per_person, '[^0-9.]', '', 'g') AS DECIMAL(38,8)), 0) AS cost,
       coalesce(TRY_CAST(regexp_replace(trip_days, '[^0-9.]', '', 'g') AS DECIMAL(38,8)), 0) AS days
FROM note_feed WHERE title IS NOT NULL
"""

NOTES_SQL = f"SELECT title, destination, cost::DOUBLE AS cost, days::DOUBLE AS days FROM ({NOTES_EXACT_SQL})"

COUNTRY_STATS_SQL = f"""
WITH v AS (
  SELECT * FROM ({CITY_RANKS_SQL})
  WHERE regexp_full_match(city, '[一-龥A-Za-z]{{2,10}}')
    AND NOT contains(city, 'http') AND NOT contains(city, '攻略')
    AND NOT contains(city, '简介') AND NOT contains(city, 'Unknown')
)
SELECT country, arg_min(city, (-visitors, city COLLATE "C")) AS top_city,
       sum(visitors)::BIGINT AS total_visitors,
       {_half_up('sum(visitors)', 'count(*)', 0)} AS avg_city_heat
FROM v GROUP BY country
"""

HOTEL_STATS_SQL = f"""
SELECT region, {_dec_mean('price', 2)} AS avg_price, {_dec_mean('score', 1)} AS avg_score,
       count(*)::BIGINT AS hotel_count
FROM ({HOTELS_EXACT_SQL}) WHERE length(region) <= 9 AND region <> 'Unknown'
GROUP BY region
"""

CITY_ATTRACTION_STATS_SQL = f"""
WITH m AS (
  SELECT city, coalesce(score, 0) AS score, coalesce(price, 0) AS price,
         coalesce(sales, 0) AS sales, coalesce(strategies, 0) AS strategies
  FROM ({ATTRACTION_SOURCES_EXACT_SQL})
  WHERE length(city) BETWEEN 2 AND 7 AND city <> '未知'
)
SELECT city, count(*)::BIGINT AS spot_count, {_dec_mean('score', 1)} AS avg_score,
       {_dec_mean('price', 2)} AS avg_price, sum(sales)::BIGINT AS total_sales,
       sum(strategies)::BIGINT AS total_strategies
FROM m GROUP BY city
"""

TRAVEL_CONSUMPTION_SQL = f"""
SELECT destination, {_dec_mean('cost', 2)} AS avg_cost, {_dec_mean('days', 1)} AS avg_days,
       count(*)::BIGINT AS note_count
FROM ({NOTES_EXACT_SQL}) WHERE length(destination) BETWEEN 2 AND 9 AND destination <> '未知'
GROUP BY destination
"""

GLOBAL_WORD_CLOUD_SQL = f"""
WITH runs AS (
  SELECT unnest(regexp_extract_all(content, '[一-龥]+')) AS keyword FROM ({COMMENTS_SQL})
), c AS (
  SELECT keyword, count(*)::BIGINT AS cnt FROM runs
  WHERE length(keyword) BETWEEN 2 AND 4 AND keyword <> '我们' GROUP BY keyword
)
SELECT keyword, cnt FROM c ORDER BY cnt DESC, keyword COLLATE "C" LIMIT 100
"""
