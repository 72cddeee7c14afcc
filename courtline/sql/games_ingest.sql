-- Flat game records of the latest usable fetch of every page, with a row index.
WITH usable AS (
  SELECT * FROM game_pages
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
),
flat AS (
  SELECT fetch_id, fetched_at, crawl_id, page, pos,
    CAST(json_extract(r, '$.id') AS BIGINT) AS id,
    CAST(json_extract_string(r, '$.date') AS TIMESTAMP) AS date,
    CAST(json_extract(r, '$.season') AS BIGINT) AS season,
    json_extract_string(r, '$.status') AS status,
    CAST(json_extract(r, '$.period') AS BIGINT) AS period,
    CAST(json_extract(r, '$.postseason') AS BOOLEAN) AS postseason,
    CAST(json_extract(r, '$.home_team_score') AS BIGINT) AS home_team_score,
    CAST(json_extract(r, '$.visitor_team_score') AS BIGINT) AS visitor_team_score,
    CAST(json_extract(r, '$.home_team.id') AS BIGINT) AS home_team_id,
    json_extract_string(r, '$.home_team.abbreviation') AS home_team_abbreviation,
    json_extract_string(r, '$.home_team.full_name') AS home_team_full_name,
    CAST(json_extract(r, '$.visitor_team.id') AS BIGINT) AS visitor_team_id,
    json_extract_string(r, '$.visitor_team.abbreviation') AS visitor_team_abbreviation,
    json_extract_string(r, '$.visitor_team.full_name') AS visitor_team_full_name
  FROM recs
)
SELECT crawl_id, page, pos, CAST(row_number() OVER (ORDER BY crawl_id, page, pos) - 1 AS BIGINT) AS row_index,
  id, date, season, status, period, postseason, home_team_score, visitor_team_score, home_team_id,
  home_team_abbreviation, home_team_full_name, visitor_team_id, visitor_team_abbreviation, visitor_team_full_name
FROM flat
