-- Per game: its players with history, their 25-average vectors in player order, and the home-win label.
WITH v AS (
  SELECT game_id, player_id, CAST(game_date AS TIMESTAMP) AS game_date,
    CAST(id AS DOUBLE) AS id,
    CASE WHEN isnan(ast) THEN NULL ELSE ast END AS ast, CASE WHEN isnan(blk) THEN NULL ELSE blk END AS blk,
    CASE WHEN isnan(dreb) THEN NULL ELSE dreb END AS dreb, CASE WHEN isnan(fg3_pct) THEN NULL ELSE fg3_pct END AS fg3_pct,
    CASE WHEN isnan(fg3a) THEN NULL ELSE fg3a END AS fg3a, CASE WHEN isnan(fg3m) THEN NULL ELSE fg3m END AS fg3m,
    CASE WHEN isnan(fg_pct) THEN NULL ELSE fg_pct END AS fg_pct, CASE WHEN isnan(fga) THEN NULL ELSE fga END AS fga,
    CASE WHEN isnan(fgm) THEN NULL ELSE fgm END AS fgm, CASE WHEN isnan(ft_pct) THEN NULL ELSE ft_pct END AS ft_pct,
    CASE WHEN isnan(fta) THEN NULL ELSE fta END AS fta,
    CASE WHEN regexp_matches(min, '^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$')
         THEN CAST(regexp_extract(min, '^\s*(\S+)\s*$', 1) AS DOUBLE) END AS min,
    CASE WHEN isnan(ftm) THEN NULL ELSE ftm END AS ftm, CASE WHEN isnan(oreb) THEN NULL ELSE oreb END AS oreb,
    CASE WHEN isnan(pf) THEN NULL ELSE pf END AS pf, CASE WHEN isnan(pts) THEN NULL ELSE pts END AS pts,
    CASE WHEN isnan(reb) THEN NULL ELSE reb END AS reb, CASE WHEN isnan(stl) THEN NULL ELSE stl END AS stl,
    CASE WHEN isnan(turnover) THEN NULL ELSE turnover END AS turnover,
    CAST(game_visitor_team_score AS DOUBLE) AS game_visitor_team_score,
    CAST(game_home_team_score AS DOUBLE) AS game_home_team_score,
    CASE WHEN isnan(player_height_feet) THEN NULL ELSE player_height_feet END AS player_height_feet,
    CASE WHEN isnan(player_height_inches) THEN NULL ELSE player_height_inches END AS player_height_inches,
    CASE WHEN isnan(player_weight_pounds) THEN NULL ELSE player_weight_pounds END AS player_weight_pounds
  FROM box_scores
), pairs AS (
  SELECT game_id, player_id, min(game_date) AS game_date FROM v GROUP BY 1, 2
), pa AS (
SELECT p.game_id, p.player_id, count(*) AS prior_rows,
  avg(h.id) AS avg_id, avg(h.ast) AS avg_ast, avg(h.blk) AS avg_blk, avg(h.dreb) AS avg_dreb,
  avg(h.fg3_pct) AS avg_fg3_pct, avg(h.fg3a) AS avg_fg3a, avg(h.fg3m) AS avg_fg3m, avg(h.fg_pct) AS avg_fg_pct,
  avg(h.fga) AS avg_fga, avg(h.fgm) AS avg_fgm, avg(h.ft_pct) AS avg_ft_pct, avg(h.fta) AS avg_fta,
  avg(h.min) AS avg_min, avg(h.ftm) AS avg_ftm, avg(h.oreb) AS avg_oreb, avg(h.pf) AS avg_pf, avg(h.pts) AS avg_pts,
  avg(h.reb) AS avg_reb, avg(h.stl) AS avg_stl, avg(h.turnover) AS avg_turnover,
  avg(h.game_visitor_team_score) AS avg_game_visitor_team_score, avg(h.game_home_team_score) AS avg_game_home_team_score,
  avg(h.player_height_feet) AS avg_player_height_feet, avg(h.player_height_inches) AS avg_player_height_inches,
  avg(h.player_weight_pounds) AS avg_player_weight_pounds
FROM pairs p JOIN v h ON h.player_id = p.player_id AND h.game_date < p.game_date
GROUP BY p.game_id, p.player_id
), m AS (
  SELECT game_id, list(player_id ORDER BY player_id) AS player_ids,
    list([avg_id, avg_ast, avg_blk, avg_dreb, avg_fg3_pct, avg_fg3a, avg_fg3m, avg_fg_pct, avg_fga, avg_fgm,
          avg_ft_pct, avg_fta, avg_min, avg_ftm, avg_oreb, avg_pf, avg_pts, avg_reb, avg_stl, avg_turnover,
          avg_game_visitor_team_score, avg_game_home_team_score, avg_player_height_feet, avg_player_height_inches,
          avg_player_weight_pounds] ORDER BY player_id) AS averages
  FROM pa GROUP BY game_id
), g AS (
  SELECT game_id, min(CAST(game_date AS TIMESTAMP)) AS game_date,
    coalesce(max(game_home_team_score) > max(game_visitor_team_score), false) AS home_win
  FROM box_scores GROUP BY game_id
)
SELECT g.game_id, g.game_date, coalesce(m.player_ids, CAST([] AS BIGINT[])) AS player_ids,
  coalesce(m.averages, CAST([] AS DOUBLE[][])) AS averages, g.home_win
FROM g LEFT JOIN m USING (game_id)
