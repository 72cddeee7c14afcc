-- One clean line per box-score id: final snapshots first, then the smallest export file, largest values.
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
)
SELECT * FROM clean
