-- Requests resolved to players whose first and last names equal the request's first two tokens.
WITH tokens AS (
  SELECT request_id, regexp_extract_all(player_name, '\S+') AS t FROM name_requests
), wanted AS (
  SELECT request_id, t[1] AS first, t[2] AS last FROM tokens WHERE len(t) >= 2
)
SELECT w.request_id, b.player_id, count(*) AS lines
FROM wanted w JOIN box_scores b ON b.player_first_name = w.first AND b.player_last_name = w.last
GROUP BY 1, 2
