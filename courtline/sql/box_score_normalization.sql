-- The 24 measures, NULL and NaN as 0, min-max scaled within each export file; a constant measure is 0.
WITH c AS (
  SELECT id, source_file, game_id, player_id,
    coalesce(CASE WHEN isnan(CAST(ast AS DOUBLE)) THEN NULL ELSE CAST(ast AS DOUBLE) END, 0) AS ast,
    coalesce(CASE WHEN isnan(CAST(blk AS DOUBLE)) THEN NULL ELSE CAST(blk AS DOUBLE) END, 0) AS blk,
    coalesce(CASE WHEN isnan(CAST(dreb AS DOUBLE)) THEN NULL ELSE CAST(dreb AS DOUBLE) END, 0) AS dreb,
    coalesce(CASE WHEN isnan(CAST(fg3_pct AS DOUBLE)) THEN NULL ELSE CAST(fg3_pct AS DOUBLE) END, 0) AS fg3_pct,
    coalesce(CASE WHEN isnan(CAST(fg3a AS DOUBLE)) THEN NULL ELSE CAST(fg3a AS DOUBLE) END, 0) AS fg3a,
    coalesce(CASE WHEN isnan(CAST(fg3m AS DOUBLE)) THEN NULL ELSE CAST(fg3m AS DOUBLE) END, 0) AS fg3m,
    coalesce(CASE WHEN isnan(CAST(fg_pct AS DOUBLE)) THEN NULL ELSE CAST(fg_pct AS DOUBLE) END, 0) AS fg_pct,
    coalesce(CASE WHEN isnan(CAST(fga AS DOUBLE)) THEN NULL ELSE CAST(fga AS DOUBLE) END, 0) AS fga,
    coalesce(CASE WHEN isnan(CAST(fgm AS DOUBLE)) THEN NULL ELSE CAST(fgm AS DOUBLE) END, 0) AS fgm,
    coalesce(CASE WHEN isnan(CAST(ft_pct AS DOUBLE)) THEN NULL ELSE CAST(ft_pct AS DOUBLE) END, 0) AS ft_pct,
    coalesce(CASE WHEN isnan(CAST(fta AS DOUBLE)) THEN NULL ELSE CAST(fta AS DOUBLE) END, 0) AS fta,
    coalesce(CASE WHEN isnan(CAST(ftm AS DOUBLE)) THEN NULL ELSE CAST(ftm AS DOUBLE) END, 0) AS ftm,
    coalesce(CASE WHEN regexp_matches(min, '^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$') THEN CAST(regexp_extract(min, '^\s*(\S+)\s*$', 1) AS DOUBLE) END, 0) AS min,
    coalesce(CASE WHEN isnan(CAST(oreb AS DOUBLE)) THEN NULL ELSE CAST(oreb AS DOUBLE) END, 0) AS oreb,
    coalesce(CASE WHEN isnan(CAST(pf AS DOUBLE)) THEN NULL ELSE CAST(pf AS DOUBLE) END, 0) AS pf,
    coalesce(CASE WHEN isnan(CAST(pts AS DOUBLE)) THEN NULL ELSE CAST(pts AS DOUBLE) END, 0) AS pts,
    coalesce(CASE WHEN isnan(CAST(reb AS DOUBLE)) THEN NULL ELSE CAST(reb AS DOUBLE) END, 0) AS reb,
    coalesce(CASE WHEN isnan(CAST(stl AS DOUBLE)) THEN NULL ELSE CAST(stl AS DOUBLE) END, 0) AS stl,
    coalesce(CASE WHEN isnan(CAST(turnover AS DOUBLE)) THEN NULL ELSE CAST(turnover AS DOUBLE) END, 0) AS turnover,
    coalesce(CASE WHEN isnan(CAST(game_home_team_score AS DOUBLE)) THEN NULL ELSE CAST(game_home_team_score AS DOUBLE) END, 0) AS game_home_team_score,
    coalesce(CASE WHEN isnan(CAST(game_visitor_team_score AS DOUBLE)) THEN NULL ELSE CAST(game_visitor_team_score AS DOUBLE) END, 0) AS game_visitor_team_score,
    coalesce(CASE WHEN isnan(CAST(player_height_feet AS DOUBLE)) THEN NULL ELSE CAST(player_height_feet AS DOUBLE) END, 0) AS player_height_feet,
    coalesce(CASE WHEN isnan(CAST(player_height_inches AS DOUBLE)) THEN NULL ELSE CAST(player_height_inches AS DOUBLE) END, 0) AS player_height_inches,
    coalesce(CASE WHEN isnan(CAST(player_weight_pounds AS DOUBLE)) THEN NULL ELSE CAST(player_weight_pounds AS DOUBLE) END, 0) AS player_weight_pounds
  FROM box_scores
), b AS (
  SELECT source_file, 
    min(ast) AS lo_ast, max(ast) AS hi_ast,
    min(blk) AS lo_blk, max(blk) AS hi_blk,
    min(dreb) AS lo_dreb, max(dreb) AS hi_dreb,
    min(fg3_pct) AS lo_fg3_pct, max(fg3_pct) AS hi_fg3_pct,
    min(fg3a) AS lo_fg3a, max(fg3a) AS hi_fg3a,
    min(fg3m) AS lo_fg3m, max(fg3m) AS hi_fg3m,
    min(fg_pct) AS lo_fg_pct, max(fg_pct) AS hi_fg_pct,
    min(fga) AS lo_fga, max(fga) AS hi_fga,
    min(fgm) AS lo_fgm, max(fgm) AS hi_fgm,
    min(ft_pct) AS lo_ft_pct, max(ft_pct) AS hi_ft_pct,
    min(fta) AS lo_fta, max(fta) AS hi_fta,
    min(ftm) AS lo_ftm, max(ftm) AS hi_ftm,
    min(min) AS lo_min, max(min) AS hi_min,
    min(oreb) AS lo_oreb, max(oreb) AS hi_oreb,
    min(pf) AS lo_pf, max(pf) AS hi_pf,
    min(pts) AS lo_pts, max(pts) AS hi_pts,
    min(reb) AS lo_reb, max(reb) AS hi_reb,
    min(stl) AS lo_stl, max(stl) AS hi_stl,
    min(turnover) AS lo_turnover, max(turnover) AS hi_turnover,
    min(game_home_team_score) AS lo_game_home_team_score, max(game_home_team_score) AS hi_game_home_team_score,
    min(game_visitor_team_score) AS lo_game_visitor_team_score, max(game_visitor_team_score) AS hi_game_visitor_team_score,
    min(player_height_feet) AS lo_player_height_feet, max(player_height_feet) AS hi_player_height_feet,
    min(player_height_inches) AS lo_player_height_inches, max(player_height_inches) AS hi_player_height_inches,
    min(player_weight_pounds) AS lo_player_weight_pounds, max(player_weight_pounds) AS hi_player_weight_pounds
  FROM c GROUP BY source_file
)
SELECT id, source_file, game_id, player_id,
  CASE WHEN lo_ast = hi_ast THEN 0.0 ELSE (ast - lo_ast) / (hi_ast - lo_ast) END AS ast,
  CASE WHEN lo_blk = hi_blk THEN 0.0 ELSE (blk - lo_blk) / (hi_blk - lo_blk) END AS blk,
  CASE WHEN lo_dreb = hi_dreb THEN 0.0 ELSE (dreb - lo_dreb) / (hi_dreb - lo_dreb) END AS dreb,
  CASE WHEN lo_fg3_pct = hi_fg3_pct THEN 0.0 ELSE (fg3_pct - lo_fg3_pct) / (hi_fg3_pct - lo_fg3_pct) END AS fg3_pct,
  CASE WHEN lo_fg3a = hi_fg3a THEN 0.0 ELSE (fg3a - lo_fg3a) / (hi_fg3a - lo_fg3a) END AS fg3a,
  CASE WHEN lo_fg3m = hi_fg3m THEN 0.0 ELSE (fg3m - lo_fg3m) / (hi_fg3m - lo_fg3m) END AS fg3m,
  CASE WHEN lo_fg_pct = hi_fg_pct THEN 0.0 ELSE (fg_pct - lo_fg_pct) / (hi_fg_pct - lo_fg_pct) END AS fg_pct,
  CASE WHEN lo_fga = hi_fga THEN 0.0 ELSE (fga - lo_fga) / (hi_fga - lo_fga) END AS fga,
  CASE WHEN lo_fgm = hi_fgm THEN 0.0 ELSE (fgm - lo_fgm) / (hi_fgm - lo_fgm) END AS fgm,
  CASE WHEN lo_ft_pct = hi_ft_pct THEN 0.0 ELSE (ft_pct - lo_ft_pct) / (hi_ft_pct - lo_ft_pct) END AS ft_pct,
  CASE WHEN lo_fta = hi_fta THEN 0.0 ELSE (fta - lo_fta) / (hi_fta - lo_fta) END AS fta,
  CASE WHEN lo_ftm = hi_ftm THEN 0.0 ELSE (ftm - lo_ftm) / (hi_ftm - lo_ftm) END AS ftm,
  CASE WHEN lo_min = hi_min THEN 0.0 ELSE (min - lo_min) / (hi_min - lo_min) END AS min,
  CASE WHEN lo_oreb = hi_oreb THEN 0.0 ELSE (oreb - lo_oreb) / (hi_oreb - lo_oreb) END AS oreb,
  CASE WHEN lo_pf = hi_pf THEN 0.0 ELSE (pf - lo_pf) / (hi_pf - lo_pf) END AS pf,
  CASE WHEN lo_pts = hi_pts THEN 0.0 ELSE (pts - lo_pts) / (hi_pts - lo_pts) END AS pts,
  CASE WHEN lo_reb = hi_reb THEN 0.0 ELSE (reb - lo_reb) / (hi_reb - lo_reb) END AS reb,
  CASE WHEN lo_stl = hi_stl THEN 0.0 ELSE (stl - lo_stl) / (hi_stl - lo_stl) END AS stl,
  CASE WHEN lo_turnover = hi_turnover THEN 0.0 ELSE (turnover - lo_turnover) / (hi_turnover - lo_turnover) END AS turnover,
  CASE WHEN lo_game_home_team_score = hi_game_home_team_score THEN 0.0 ELSE (game_home_team_score - lo_game_home_team_score) / (hi_game_home_team_score - lo_game_home_team_score) END AS game_home_team_score,
  CASE WHEN lo_game_visitor_team_score = hi_game_visitor_team_score THEN 0.0 ELSE (game_visitor_team_score - lo_game_visitor_team_score) / (hi_game_visitor_team_score - lo_game_visitor_team_score) END AS game_visitor_team_score,
  CASE WHEN lo_player_height_feet = hi_player_height_feet THEN 0.0 ELSE (player_height_feet - lo_player_height_feet) / (hi_player_height_feet - lo_player_height_feet) END AS player_height_feet,
  CASE WHEN lo_player_height_inches = hi_player_height_inches THEN 0.0 ELSE (player_height_inches - lo_player_height_inches) / (hi_player_height_inches - lo_player_height_inches) END AS player_height_inches,
  CASE WHEN lo_player_weight_pounds = hi_player_weight_pounds THEN 0.0 ELSE (player_weight_pounds - lo_player_weight_pounds) / (hi_player_weight_pounds - lo_player_weight_pounds) END AS player_weight_pounds
FROM c JOIN b USING (source_file)
