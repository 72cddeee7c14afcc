-- Records lost or repeated by each crawl: every id of the latest usable fetch of each page.
WITH fetches AS (
  SELECT 'players' AS endpoint, * FROM player_pages UNION ALL SELECT 'games', * FROM game_pages UNION ALL SELECT 'stats', * FROM stat_pages
), usable AS (
  SELECT * FROM fetches WHERE http_status = 200 AND json_valid(body) AND coalesce(json_type(body, '$.data') = 'ARRAY', false)
), counted AS (
  SELECT * FROM usable QUALIFY row_number() OVER (PARTITION BY endpoint, crawl_id, page ORDER BY fetched_at DESC, fetch_id DESC) = 1
), ids AS (
  SELECT endpoint, crawl_id, page, unnest(CAST(json_extract(body, '$.data[*].id') AS BIGINT[])) AS id FROM counted
), placed AS (
  SELECT *, min(page) OVER (PARTITION BY endpoint, crawl_id, id) AS lowest FROM ids WHERE id IS NOT NULL
), totals AS (
  SELECT endpoint, crawl_id, CAST(json_extract(arg_min(body, (page, fetched_at, fetch_id)), '$.meta.total_count') AS BIGINT) AS total_count
  FROM usable GROUP BY 1, 2
)
SELECT t.endpoint, t.crawl_id, any_value(total_count) AS total_count, count(id) AS records, count(DISTINCT id) AS distinct_ids,
  count(id) - count(DISTINCT id) AS repeated_records, any_value(total_count) - count(DISTINCT id) AS missing_records,
  count(DISTINCT page) FILTER (WHERE page > lowest) AS overlapping_pages
FROM totals t LEFT JOIN placed p ON t.endpoint = p.endpoint AND t.crawl_id = p.crawl_id
GROUP BY 1, 2
