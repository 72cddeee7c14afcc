-- Dated team versions per player over successive roster crawls.
WITH usable AS (
  SELECT * FROM player_pages WHERE http_status = 200 AND json_valid(body) AND json_type(body, '$.data') = 'ARRAY'
), crawls AS (
  SELECT crawl_id, min(fetched_at) AS t FROM usable GROUP BY 1
), recs AS (
  SELECT crawl_id, page, fetched_at, CAST(generate_subscripts(json_extract(body, '$.data[*]'), 1) - 1 AS INTEGER) AS pos,
    unnest(json_extract(body, '$.data[*]')) AS r FROM usable
), obs AS (
  SELECT player_id, crawl_id, arg_max_null(team_id, (page, pos, fetched_at)) AS team_id FROM (
    SELECT CAST(json_extract(r, '$.id') AS BIGINT) AS player_id, crawl_id, page, pos, fetched_at,
      CAST(json_extract(r, '$.team.id') AS BIGINT) AS team_id FROM recs
  ) WHERE player_id IS NOT NULL GROUP BY 1, 2
), marked AS (
  SELECT o.player_id, o.team_id, c.t,
    lag(o.team_id) OVER (PARTITION BY o.player_id ORDER BY c.t) AS prev,
    row_number() OVER (PARTITION BY o.player_id ORDER BY c.t) AS rn
  FROM obs o JOIN crawls c USING (crawl_id)
), starts AS (
  SELECT * FROM marked WHERE rn = 1 OR team_id IS DISTINCT FROM prev
)
SELECT player_id, team_id, t AS valid_from, lead(t) OVER (PARTITION BY player_id ORDER BY t) AS valid_to,
  lead(t) OVER (PARTITION BY player_id ORDER BY t) IS NULL AS is_current
FROM starts
