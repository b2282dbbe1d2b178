"""The review jobs written as SQL for DuckDB over the same tables, used as
independent checks of the Spark plans in the test suite."""

# Clean review rows without the row key (its suffix comes from file positions).
CLEAN_REVIEWS_SQL = r"""
WITH parsed AS (
  SELECT spot_name, review_time, star, review_text,
         regexp_replace(review_time, '[ \t\r\n]', '', 'g') AS tt
  FROM review_feed
), timed AS (
  SELECT *, CASE WHEN regexp_full_match(tt, '[0-9]{4}-[0-9]{2}-[0-9]{2}[0-9]{2}:[0-9]{2}:[0-9]{2}')
                 THEN try_strptime(tt, '%Y-%m-%d%H:%M:%S') END AS ts
  FROM parsed
)
SELECT spot_name AS scenic_name,
       ts AS comment_time,
       strftime(ts, '%Y') AS year, strftime(ts, '%m') AS month, strftime(ts, '%d') AS day,
       CAST(trunc(TRY_CAST(regexp_replace(star, '^\s+|\s+$', '', 'g') AS DECIMAL(38,8))) AS INTEGER) AS star,
       review_text AS comment
FROM timed
WHERE ts IS NOT NULL AND star IS NOT NULL
  AND spot_name IS NOT NULL AND spot_name <> ''
  AND review_text IS NOT NULL AND review_text <> ''
"""


def _half_up(num: str, den: str, places: int) -> str:
    scale = 10 ** places
    return (f"(CASE WHEN {den} > 0 THEN sign({num}) * "
            f"((abs({num})::HUGEINT * {2 * scale} + {den}) // (2 * {den}))::DOUBLE / {scale} END)")


RATING_REPORTS_SQL = f"""
WITH clean AS ({CLEAN_REVIEWS_SQL}), c AS (SELECT *, strftime(comment_time, '%Y-%m') AS ym FROM clean)
SELECT 'attraction' AS report, scenic_name, NULL::VARCHAR AS ym, NULL::INTEGER AS star,
       count(*)::BIGINT AS comment_cnt, {_half_up('sum(star)', 'count(star)', 2)} AS avg_star
FROM c GROUP BY scenic_name
UNION ALL
SELECT 'month', NULL, ym, NULL, count(*)::BIGINT, {_half_up('sum(star)', 'count(star)', 2)}
FROM c GROUP BY ym
UNION ALL
SELECT 'attraction_month', scenic_name, ym, NULL, count(*)::BIGINT, {_half_up('sum(star)', 'count(star)', 2)}
FROM c GROUP BY scenic_name, ym
UNION ALL
SELECT 'star', NULL, NULL, star, count(*)::BIGINT, NULL::DOUBLE FROM c GROUP BY star
"""

QUARANTINED_REVIEWS_SQL = r"""
WITH parsed AS (
  SELECT *, regexp_replace(review_time, '[ \t\r\n]', '', 'g') AS tt FROM review_feed
), timed AS (
  SELECT *, CASE WHEN regexp_full_match(tt, '[0-9]{4}-[0-9]{2}-[0-9]{2}[0-9]{2}:[0-9]{2}:[0-9]{2}')
                 THEN try_strptime(tt, '%Y-%m-%d%H:%M:%S') END AS ts
  FROM parsed
), r AS (
  SELECT CASE WHEN ts IS NULL THEN 'time'
              WHEN star IS NULL THEN 'star'
              WHEN spot_name IS NULL OR spot_name = '' THEN 'name'
              WHEN review_text IS NULL OR review_text = '' THEN 'text' END AS reason,
         spot_name AS scenic_name, review_time AS date, star, review_text AS comment
  FROM timed
)
SELECT * FROM r WHERE reason IS NOT NULL
"""

DISTINCT_REVIEWS_SQL = f"""
WITH clean AS ({CLEAN_REVIEWS_SQL})
SELECT scenic_name, comment_time, star, comment, count(*)::BIGINT AS copies
FROM clean GROUP BY scenic_name, comment_time, star, comment
"""

ATTRACTION_DIMENSION_SQL = f"""
WITH clean AS ({CLEAN_REVIEWS_SQL}), s AS (
  SELECT scenic_name, count(*)::BIGINT AS comment_count,
         {_half_up('sum(star)', 'count(star)', 2)} AS avg_star,
         min(comment_time) AS first_comment_time, max(comment_time) AS last_comment_time
  FROM clean WHERE star IS NOT NULL GROUP BY scenic_name
)
SELECT (row_number() OVER (ORDER BY scenic_name COLLATE "C"))::BIGINT AS scenic_id, *
FROM s
"""

ATTACHED_ATTRACTION_IDS_SQL = f"""
WITH clean AS ({CLEAN_REVIEWS_SQL}), dim AS ({ATTRACTION_DIMENSION_SQL})
SELECT d.scenic_id, c.scenic_name, c.comment_time, c.star, c.comment
FROM clean c LEFT JOIN dim d ON c.scenic_name = d.scenic_name
WHERE c.star IS NOT NULL
"""

KNOWN_ATTRACTION_MATCHES_SQL = f"""
WITH clean AS ({CLEAN_REVIEWS_SQL}),
ids AS (SELECT scenic_name, max(scenic_id) AS scenic_id FROM scenic_spot GROUP BY scenic_name)
SELECT i.scenic_id, c.scenic_name, c.comment_time, c.star, c.comment
FROM clean c JOIN ids i ON c.scenic_name = i.scenic_name
"""

REVIEW_BULK_ROWS_SQL = f"""
WITH clean AS ({CLEAN_REVIEWS_SQL})
SELECT strftime(comment_time, '%Y-%m-%d %H:%M:%S') AS comment_time, year, month, day,
       coalesce(CAST(star AS VARCHAR), '') AS star,
       translate(comment, chr(9) || chr(13) || chr(10), '   ') AS comment,
       translate(scenic_name, chr(9) || chr(13) || chr(10), '   ') AS scenic_name
FROM clean
"""

PARSE_AUDIT_SQL = r"""
WITH t AS (
  SELECT CASE WHEN regexp_full_match(regexp_replace(review_time, '[ \t\r\n]', '', 'g'),
                                     '[0-9]{4}-[0-9]{2}-[0-9]{2}[0-9]{2}:[0-9]{2}:[0-9]{2}')
              THEN try_strptime(regexp_replace(review_time, '[ \t\r\n]', '', 'g'), '%Y-%m-%d%H:%M:%S')
         END AS ts
  FROM review_feed
)
SELECT count(*)::BIGINT AS total, count(ts)::BIGINT AS parsed, (count(*) - count(ts))::BIGINT AS unparsed FROM t
"""

ATTRACTION_STAR_DISTRIBUTION_SQL = f"""
WITH clean AS ({CLEAN_REVIEWS_SQL}),
top AS (SELECT scenic_name FROM clean GROUP BY 1 ORDER BY count(*) DESC, scenic_name COLLATE "C" LIMIT 1)
SELECT c.scenic_name, c.star, count(*)::BIGINT AS cnt FROM clean c JOIN top USING (scenic_name)
GROUP BY 1, 2
"""
