-- Box-score ids whose game or player no usable landed page knows.
WITH games AS (
  SELECT DISTINCT CAST(unnest(json_extract(body, '$.data[*].id')) AS BIGINT) AS id FROM game_pages
  WHERE http_status = 200 AND json_valid(body) AND json_type(body, '$.data') = 'ARRAY'
), people AS (
  SELECT DISTINCT CAST(unnest(json_extract(body, '$.data[*].id')) AS BIGINT) AS id FROM player_pages
  WHERE http_status = 200 AND json_valid(body) AND json_type(body, '$.data') = 'ARRAY'
), triples AS (
  SELECT DISTINCT id, game_id, player_id FROM box_scores
)
SELECT t.id, t.game_id, t.player_id, g.id IS NULL AS missing_game, p.id IS NULL AS missing_player
FROM triples t LEFT JOIN games g ON t.game_id = g.id LEFT JOIN people p ON t.player_id = p.id
WHERE g.id IS NULL OR p.id IS NULL
