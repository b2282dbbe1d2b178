"""The hotel keyed-store jobs written as SQL for DuckDB, used as checks."""

from tripscope.plans.destinations_sql import HOTELS_SQL

HOTEL_CELLS_SQL = f"""
WITH h AS ({HOTELS_SQL})
SELECT region || '_' || name AS rowkey, 'info' AS family, 'name' AS qualifier, name AS value FROM h
UNION ALL SELECT region || '_' || name, 'price', 'val', CAST(price AS VARCHAR) FROM h
UNION ALL SELECT region || '_' || name, 'price', 'score', CAST(score AS VARCHAR) FROM h
"""

RAW_CELLS_TO_ROWS_SQL = """
WITH c AS (
  SELECT coalesce(region, 'Unknown') || '_' || title AS rowkey, crawled_at AS version,
         title AS name, coalesce(price, '') AS price, coalesce(score, '') AS score
  FROM hotel_feed WHERE title IS NOT NULL
)
SELECT rowkey, arg_max(name, (version, name)) AS name, arg_max(price, (version, price)) AS price,
       arg_max(score, (version, score)) AS score
FROM c GROUP BY rowkey
"""

_LATEST = """
SELECT region, name, price, score, crawled_at FROM (
  SELECT *, row_number() OVER (PARTITION BY region, name ORDER BY crawled_at DESC, price DESC, score DESC) rn
  FROM (
    SELECT coalesce(region, 'Unknown') AS region, title AS name,
           coalesce(TRY_CAST(replace(price, '¥', '') AS DECIMAL(38,8)), 0)::DOUBLE AS price,
           coalesce(TRY_CAST(score AS DECIMAL(38,8)), 0)::DOUBLE AS score, crawled_at
    FROM hotel_feed WHERE title IS NOT NULL AND crawled_at {cmp} TIMESTAMP '2025-01-01 00:00:00'))
WHERE rn = 1
"""

HOTEL_UPSERT_SQL = f"""
WITH cur AS ({_LATEST.format(cmp='<')}), b AS ({_LATEST.format(cmp='>=')})
SELECT coalesce(cur.region, b.region) AS region, coalesce(cur.name, b.name) AS name,
       CASE WHEN b.name IS NOT NULL THEN b.price ELSE cur.price END AS price,
       cur.score AS score,
       CASE WHEN b.name IS NOT NULL THEN b.crawled_at ELSE cur.crawled_at END AS crawled_at
FROM cur FULL JOIN b ON cur.region = b.region AND cur.name = b.name
"""

REGION_FROM_KEY_SQL = f"""
SELECT DISTINCT rowkey, CASE WHEN contains(rowkey, '_') THEN split_part(rowkey, '_', 1) ELSE '其他' END AS region
FROM ({HOTEL_CELLS_SQL})
"""
