-- Points per possession and the four factors of every team and season, from clean lines.
WITH candidates AS (
  SELECT *, min(source_file) OVER (PARTITION BY id) AS best_file
  FROM (SELECT *, coalesce(game_status = 'Final', false) AS is_final,
          bool_or(coalesce(game_status = 'Final', false)) OVER (PARTITION BY id) AS any_final FROM box_scores)
  WHERE is_final = any_final
), lines AS (
  SELECT id, max(game_id) AS game_id, max(game_season) AS game_season, max(team_id) AS team_id,
    max(game_home_team_id) AS home, max(game_visitor_team_id) AS visitor,
    max(pts) FILTER (WHERE NOT isnan(pts)) AS pts,
    max(fgm) FILTER (WHERE NOT isnan(fgm)) AS fgm,
    max(fga) FILTER (WHERE NOT isnan(fga)) AS fga,
    max(fg3m) FILTER (WHERE NOT isnan(fg3m)) AS fg3m,
    max(ftm) FILTER (WHERE NOT isnan(ftm)) AS ftm,
    max(fta) FILTER (WHERE NOT isnan(fta)) AS fta,
    max(oreb) FILTER (WHERE NOT isnan(oreb)) AS oreb,
    max(dreb) FILTER (WHERE NOT isnan(dreb)) AS dreb,
    max(turnover) FILTER (WHERE NOT isnan(turnover)) AS turnover
  FROM candidates WHERE source_file = best_file GROUP BY id
), sides AS (
  SELECT game_id, game_season, home, visitor, team_id, coalesce(sum(pts), 0) AS pts,
    coalesce(sum(fgm), 0) AS fgm,
    coalesce(sum(fga), 0) AS fga,
    coalesce(sum(fg3m), 0) AS fg3m,
    coalesce(sum(ftm), 0) AS ftm,
    coalesce(sum(fta), 0) AS fta,
    coalesce(sum(oreb), 0) AS oreb,
    coalesce(sum(dreb), 0) AS dreb,
    coalesce(sum(turnover), 0) AS turnover
  FROM lines WHERE home <> visitor AND team_id IN (home, visitor) GROUP BY 1, 2, 3, 4, 5
), totals AS (
  SELECT a.team_id, game_season, count(*) AS games, sum(a.pts) AS pts, sum(a.fgm) AS fgm, sum(a.fga) AS fga, sum(a.fg3m) AS fg3m, sum(a.ftm) AS ftm, sum(a.fta) AS fta, sum(a.oreb) AS oreb, sum(a.dreb) AS dreb, sum(a.turnover) AS turnover, sum(b.pts) AS opp_pts, sum(b.fgm) AS opp_fgm, sum(b.fga) AS opp_fga, sum(b.fg3m) AS opp_fg3m, sum(b.ftm) AS opp_ftm, sum(b.fta) AS opp_fta, sum(b.oreb) AS opp_oreb, sum(b.dreb) AS opp_dreb, sum(b.turnover) AS opp_turnover
  FROM sides a JOIN sides b USING (game_id, game_season, home, visitor) WHERE a.team_id <> b.team_id
  GROUP BY 1, 2
), p AS (
  SELECT *, fga + 0.44 * fta - oreb + turnover AS poss, opp_fga + 0.44 * opp_fta - opp_oreb + opp_turnover AS opp_poss FROM totals
)
SELECT team_id, game_season, games, poss AS possessions, 100 * pts / nullif(poss, 0) AS off_rating, 100 * opp_pts / nullif(opp_poss, 0) AS def_rating,
  (fgm + 0.5 * fg3m) / nullif(fga, 0) AS efg_pct, turnover / nullif(poss, 0) AS turnover_rate,
  oreb / nullif(oreb + opp_dreb, 0) AS oreb_pct, ftm / nullif(fga, 0) AS ft_rate
FROM p
