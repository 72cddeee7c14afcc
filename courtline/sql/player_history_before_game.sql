-- Landed lines of the players of game 1050 dated strictly before it, repeats kept.
WITH target AS (
  SELECT player_id, min(CAST(game_date AS TIMESTAMP)) AS d FROM box_scores WHERE game_id = 1050 GROUP BY 1
)
SELECT b.id, b.game_id, b.player_id, CAST(b.game_date AS TIMESTAMP) AS game_date, b.pts, b.min, b.source_file
FROM box_scores b JOIN target t ON b.player_id = t.player_id AND CAST(b.game_date AS TIMESTAMP) < t.d
