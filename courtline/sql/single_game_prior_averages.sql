-- Prior averages of the players of game 1050 over their lines dated strictly before it.
WITH target AS (
  SELECT player_id, min(CAST(game_date AS TIMESTAMP)) AS d FROM box_scores WHERE game_id = 1050 GROUP BY 1
), h AS (
  SELECT b.player_id, CASE WHEN isnan(b.pts) THEN NULL ELSE b.pts END AS pts,
    CASE WHEN regexp_matches(b.min, '^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$')
         THEN CAST(regexp_extract(b.min, '^\s*(\S+)\s*$', 1) AS DOUBLE) END AS min,
    CASE WHEN isnan(b.reb) THEN NULL ELSE b.reb END AS reb, CASE WHEN isnan(b.ast) THEN NULL ELSE b.ast END AS ast,
    CAST(b.id AS DOUBLE) AS id
  FROM box_scores b JOIN target t ON b.player_id = t.player_id AND CAST(b.game_date AS TIMESTAMP) < t.d
)
SELECT CAST(1050 AS BIGINT) AS game_id, player_id, count(*) AS prior_rows, avg(pts) AS avg_pts, avg(min) AS avg_min,
  avg(reb) AS avg_reb, avg(ast) AS avg_ast, avg(id) AS avg_id
FROM h GROUP BY player_id
