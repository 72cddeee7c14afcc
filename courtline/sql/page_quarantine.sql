-- Every unusable fetch with its reason and whether a later usable fetch replaced it.
WITH fetches AS (
SELECT 'players' AS endpoint, fetch_id, crawl_id, page, fetched_at, http_status,
  http_status = 200 AND json_valid(body) AND coalesce(json_type(body, '$.data') = 'ARRAY', false) AS usable,
  CASE WHEN http_status = 200 AND json_valid(body) AND coalesce(json_type(body, '$.data') = 'ARRAY', false)
       THEN CAST(json_extract(body, '$.meta.total_pages') AS BIGINT) END AS total_pages,
  CASE WHEN http_status <> 200 THEN 'status' WHEN NOT json_valid(body) THEN 'unparsable'
       WHEN coalesce(json_type(body, '$.data') = 'ARRAY', false) THEN NULL ELSE 'no_data' END AS reason
FROM player_pages
UNION ALL
SELECT 'games' AS endpoint, fetch_id, crawl_id, page, fetched_at, http_status,
  http_status = 200 AND json_valid(body) AND coalesce(json_type(body, '$.data') = 'ARRAY', false) AS usable,
  CASE WHEN http_status = 200 AND json_valid(body) AND coalesce(json_type(body, '$.data') = 'ARRAY', false)
       THEN CAST(json_extract(body, '$.meta.total_pages') AS BIGINT) END AS total_pages,
  CASE WHEN http_status <> 200 THEN 'status' WHEN NOT json_valid(body) THEN 'unparsable'
       WHEN coalesce(json_type(body, '$.data') = 'ARRAY', false) THEN NULL ELSE 'no_data' END AS reason
FROM game_pages
UNION ALL
SELECT 'stats' AS endpoint, fetch_id, crawl_id, page, fetched_at, http_status,
  http_status = 200 AND json_valid(body) AND coalesce(json_type(body, '$.data') = 'ARRAY', false) AS usable,
  CASE WHEN http_status = 200 AND json_valid(body) AND coalesce(json_type(body, '$.data') = 'ARRAY', false)
       THEN CAST(json_extract(body, '$.meta.total_pages') AS BIGINT) END AS total_pages,
  CASE WHEN http_status <> 200 THEN 'status' WHEN NOT json_valid(body) THEN 'unparsable'
       WHEN coalesce(json_type(body, '$.data') = 'ARRAY', false) THEN NULL ELSE 'no_data' END AS reason
FROM stat_pages
)
SELECT f.endpoint, f.fetch_id, f.crawl_id, f.page, f.fetched_at, f.http_status, f.reason,
  EXISTS (SELECT 1 FROM fetches g WHERE g.usable AND g.endpoint = f.endpoint AND g.crawl_id = f.crawl_id
          AND g.page = f.page AND g.fetched_at > f.fetched_at) AS refetched
FROM fetches f WHERE NOT f.usable
