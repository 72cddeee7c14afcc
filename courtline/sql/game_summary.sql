-- One row per game from its landed lines; the largest scores seen are the final ones.
SELECT game_id, CAST(min(game_date) AS TIMESTAMP) AS game_date, max(game_season) AS game_season,
  max(game_home_team_id) AS home_team_id, max(game_visitor_team_id) AS visitor_team_id,
  max(game_home_team_score) AS home_score, max(game_visitor_team_score) AS visitor_score,
  coalesce(max(game_home_team_score) > max(game_visitor_team_score), false) AS home_win,
  count(*) AS lines, count(DISTINCT player_id) AS players, list(DISTINCT player_id ORDER BY player_id) AS roster
FROM box_scores GROUP BY game_id
