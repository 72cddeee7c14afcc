-- Final games whose reported scores differ from the points summed over their clean lines.
WITH landed AS (
  SELECT id, source_file, game_id, game_date, game_season, player_id, team_id, game_status,
    game_home_team_id, game_visitor_team_id, game_home_team_score, game_visitor_team_score,
    CASE WHEN isnan(pts) THEN NULL ELSE pts END AS pts, CASE WHEN isnan(reb) THEN NULL ELSE reb END AS reb,
    CASE WHEN isnan(ast) THEN NULL ELSE ast END AS ast, CASE WHEN isnan(stl) THEN NULL ELSE stl END AS stl,
    CASE WHEN isnan(blk) THEN NULL ELSE blk END AS blk, CASE WHEN isnan(fgm) THEN NULL ELSE fgm END AS fgm,
    CASE WHEN isnan(fga) THEN NULL ELSE fga END AS fga, CASE WHEN isnan(fg3m) THEN NULL ELSE fg3m END AS fg3m,
    CASE WHEN isnan(fg3a) THEN NULL ELSE fg3a END AS fg3a, CASE WHEN isnan(ftm) THEN NULL ELSE ftm END AS ftm,
    CASE WHEN isnan(fta) THEN NULL ELSE fta END AS fta,
    CASE WHEN regexp_matches(min, '^\s*[0-9]+:[0-5][0-9]\s*$')
         THEN CAST(regexp_extract(min, '^\s*([0-9]+):', 1) AS DOUBLE)
              + CAST(regexp_extract(min, ':([0-5][0-9])\s*$', 1) AS DOUBLE) / 60
         WHEN regexp_matches(min, '^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$')
         THEN CAST(regexp_extract(min, '^\s*(\S+)\s*$', 1) AS DOUBLE) END AS minutes,
    coalesce(game_status = 'Final', false) AS is_final
  FROM box_scores
), ranked AS (
  SELECT *, bool_or(is_final) OVER (PARTITION BY id) AS any_final, count(*) OVER (PARTITION BY id) AS copies
  FROM landed
), candidates AS (
  SELECT *, min(source_file) OVER (PARTITION BY id) AS best_file FROM ranked WHERE is_final = any_final
), clean AS (
  SELECT id, max(game_id) AS game_id, CAST(max(game_date) AS TIMESTAMP) AS game_date, max(game_season) AS game_season,
    max(player_id) AS player_id, max(team_id) AS team_id, max(game_status) AS game_status,
    max(game_home_team_id) AS game_home_team_id, max(game_visitor_team_id) AS game_visitor_team_id,
    max(game_home_team_score) AS game_home_team_score, max(game_visitor_team_score) AS game_visitor_team_score,
    max(pts) AS pts, max(reb) AS reb, max(ast) AS ast, max(stl) AS stl, max(blk) AS blk, max(fgm) AS fgm,
    max(fga) AS fga, max(fg3m) AS fg3m, max(fg3a) AS fg3a, max(ftm) AS ftm, max(fta) AS fta,
    max(minutes) AS minutes, max(best_file) AS source_file, max(copies) AS copies
  FROM candidates WHERE source_file = best_file GROUP BY id
),
usable AS (
  SELECT * FROM game_pages
  WHERE http_status = 200 AND json_valid(body) AND json_type(body, '$.data') = 'ARRAY'
),
recs AS (
  SELECT fetch_id, fetched_at, crawl_id, page,
    CAST(generate_subscripts(json_extract(body, '$.data[*]'), 1) - 1 AS INTEGER) AS pos,
    unnest(json_extract(body, '$.data[*]')) AS r
  FROM usable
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
),
current_games AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, fetch_id DESC, pos DESC) AS rn,
      count(*) OVER (PARTITION BY id) AS records
    FROM flat
  ) WHERE rn = 1
), finals AS (
  SELECT * FROM current_games WHERE status = 'Final'
), per_game AS (
  SELECT c.game_id, coalesce(sum(c.pts) FILTER (WHERE c.team_id = f.home_team_id), 0) AS summed_home,
    coalesce(sum(c.pts) FILTER (WHERE c.team_id = f.visitor_team_id), 0) AS summed_visitor,
    count(*) FILTER (WHERE c.team_id IS NULL) AS lines_without_team, count(*) FILTER (WHERE c.pts IS NULL) AS lines_without_pts
  FROM clean c JOIN finals f ON c.game_id = f.id GROUP BY c.game_id
)
SELECT f.id AS game_id, f.home_team_score AS reported_home, CAST(p.summed_home AS DOUBLE) AS summed_home,
  f.visitor_team_score AS reported_visitor, CAST(p.summed_visitor AS DOUBLE) AS summed_visitor,
  p.lines_without_team, p.lines_without_pts
FROM finals f JOIN per_game p ON p.game_id = f.id
WHERE p.summed_home IS DISTINCT FROM f.home_team_score OR p.summed_visitor IS DISTINCT FROM f.visitor_team_score
