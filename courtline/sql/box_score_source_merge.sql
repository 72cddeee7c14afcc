-- One current line per box-score id from the exports' clean lines and the latest crawled records.
WITH landed AS (
  SELECT *, CASE WHEN regexp_matches(min, '^\s*[0-9]+:[0-5][0-9]\s*$')
         THEN CAST(regexp_extract(min, '^\s*([0-9]+):', 1) AS DOUBLE) + CAST(regexp_extract(min, ':([0-5][0-9])\s*$', 1) AS DOUBLE) / 60
         WHEN regexp_matches(min, '^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$')
         THEN CAST(regexp_extract(min, '^\s*(\S+)\s*$', 1) AS DOUBLE) END AS minutes,
    coalesce(game_status = 'Final', false) AS is_final
  FROM box_scores
), candidates AS (
  SELECT *, min(source_file) OVER (PARTITION BY id) AS best_file
  FROM (SELECT *, bool_or(is_final) OVER (PARTITION BY id) AS any_final FROM landed) WHERE is_final = any_final
), export AS (
  SELECT id, max(game_id) AS game_id, CAST(max(game_date) AS TIMESTAMP) AS game_date, max(game_season) AS game_season, max(player_id) AS player_id,
    max(team_id) AS team_id, max(pts) FILTER (WHERE NOT isnan(pts)) AS pts, max(reb) FILTER (WHERE NOT isnan(reb)) AS reb,
    max(ast) FILTER (WHERE NOT isnan(ast)) AS ast, max(minutes) AS minutes, bool_or(is_final) AS is_final
  FROM candidates WHERE source_file = best_file GROUP BY id
), records AS (
  SELECT fetched_at, fetch_id, generate_subscripts(json_extract(body, '$.data[*]'), 1) AS pos, unnest(json_extract(body, '$.data[*]')) AS r
  FROM stat_pages WHERE http_status = 200 AND json_valid(body) AND json_type(body, '$.data') = 'ARRAY'
), crawl AS (
  SELECT CAST(json_extract(r, '$.id') AS BIGINT) AS id, CAST(json_extract(r, '$.game.id') AS BIGINT) AS game_id,
    CAST(json_extract_string(r, '$.game.date') AS TIMESTAMP) AS game_date, CAST(json_extract(r, '$.game.season') AS BIGINT) AS game_season,
    CAST(json_extract(r, '$.player.id') AS BIGINT) AS player_id, CAST(json_extract(r, '$.team.id') AS BIGINT) AS team_id,
    CAST(json_extract(r, '$.pts') AS DOUBLE) AS pts, CAST(json_extract(r, '$.reb') AS DOUBLE) AS reb, CAST(json_extract(r, '$.ast') AS DOUBLE) AS ast,
    CASE WHEN regexp_matches(json_extract_string(r, '$.min'), '^\s*[0-9]+:[0-5][0-9]\s*$')
         THEN CAST(split_part(trim(json_extract_string(r, '$.min')), ':', 1) AS DOUBLE) + CAST(split_part(trim(json_extract_string(r, '$.min')), ':', 2) AS DOUBLE) / 60
         WHEN regexp_matches(json_extract_string(r, '$.min'), '^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$')
         THEN CAST(trim(json_extract_string(r, '$.min')) AS DOUBLE) END AS minutes,
    coalesce(json_extract_string(r, '$.game.status') = 'Final', false) AS is_final
  FROM records WHERE json_extract(r, '$.id') IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY CAST(json_extract(r, '$.id') AS BIGINT) ORDER BY fetched_at DESC, fetch_id DESC, pos DESC) = 1
), sides AS (
  SELECT coalesce(c.id, e.id) AS key, c.id IS NOT NULL AS in_crawl, e.id IS NOT NULL AS in_export, c, e,
    coalesce(c.is_final, false) OR NOT coalesce(e.is_final, false) AS use_c, coalesce(e.is_final, false) OR NOT coalesce(c.is_final, false) AS use_e
  FROM crawl c FULL JOIN export e ON c.id = e.id
)
SELECT key AS id,
  coalesce(CASE WHEN use_c THEN c.game_id END, CASE WHEN use_e THEN e.game_id END) AS game_id,
  coalesce(CASE WHEN use_c THEN c.game_date END, CASE WHEN use_e THEN e.game_date END) AS game_date,
  coalesce(CASE WHEN use_c THEN c.game_season END, CASE WHEN use_e THEN e.game_season END) AS game_season,
  coalesce(CASE WHEN use_c THEN c.player_id END, CASE WHEN use_e THEN e.player_id END) AS player_id,
  coalesce(CASE WHEN use_c THEN c.team_id END, CASE WHEN use_e THEN e.team_id END) AS team_id,
  coalesce(CASE WHEN use_c THEN c.pts END, CASE WHEN use_e THEN e.pts END) AS pts,
  coalesce(CASE WHEN use_c THEN c.reb END, CASE WHEN use_e THEN e.reb END) AS reb,
  coalesce(CASE WHEN use_c THEN c.ast END, CASE WHEN use_e THEN e.ast END) AS ast,
  coalesce(CASE WHEN use_c THEN c.minutes END, CASE WHEN use_e THEN e.minutes END) AS minutes,
  CASE WHEN in_crawl AND in_export THEN 'both' WHEN in_crawl THEN 'crawl' ELSE 'export' END AS origin,
  use_c AND use_e AND coalesce(c.pts <> e.pts, false) AS pts_changed
FROM sides
