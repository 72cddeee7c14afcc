-- One roster row per player record of the latest usable fetch of every page.
WITH usable AS (
  SELECT * FROM player_pages
  WHERE http_status = 200 AND json_valid(body) AND json_type(body, '$.data') = 'ARRAY'
),
latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY crawl_id, page ORDER BY fetched_at DESC, fetch_id DESC) AS rn FROM usable
  ) WHERE rn = 1
),
recs AS (
  SELECT fetch_id, fetched_at, crawl_id, page,
    CAST(generate_subscripts(json_extract(body, '$.data[*]'), 1) - 1 AS INTEGER) AS pos,
    unnest(json_extract(body, '$.data[*]')) AS r
  FROM latest
)
SELECT crawl_id, page, pos, CAST(json_extract(r, '$.id') AS BIGINT) AS id,
  json_extract_string(r, '$.first_name') AS first_name, json_extract_string(r, '$.last_name') AS last_name,
  json_extract_string(r, '$.position') AS position,
  CAST(json_extract(r, '$.height_feet') AS DOUBLE) AS height_feet,
  CAST(json_extract(r, '$.height_inches') AS DOUBLE) AS height_inches,
  CAST(json_extract(r, '$.weight_pounds') AS DOUBLE) AS weight_pounds,
  coalesce(CAST(CAST(json_extract(r, '$.team.id') AS BIGINT) AS VARCHAR), '') AS team_id,
  coalesce(json_extract_string(r, '$.team.abbreviation'), '') AS team
FROM recs
