-- Final games without box-score lines, and lined games without a final record.
WITH usable AS (
  SELECT * FROM game_pages WHERE http_status = 200 AND json_valid(body) AND json_type(body, '$.data') = 'ARRAY'
), recs AS (
  SELECT fetch_id, fetched_at, CAST(generate_subscripts(json_extract(body, '$.data[*]'), 1) - 1 AS INTEGER) AS pos,
    unnest(json_extract(body, '$.data[*]')) AS r FROM usable
), flat AS (
  SELECT fetch_id, fetched_at, pos, CAST(json_extract(r, '$.id') AS BIGINT) AS id,
    CAST(json_extract(r, '$.season') AS BIGINT) AS season, json_extract_string(r, '$.status') AS status FROM recs
), finals AS (
  SELECT id, season FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, fetch_id DESC, pos DESC) AS rn FROM flat
  ) WHERE rn = 1 AND status = 'Final'
), lined AS (
  SELECT game_id, count(*) AS lines, max(game_season) AS season FROM box_scores GROUP BY 1
)
SELECT coalesce(f.id, l.game_id) AS game_id, coalesce(f.season, l.season) AS season,
  CASE WHEN l.game_id IS NULL THEN 'no_lines' ELSE 'no_final_record' END AS kind, coalesce(l.lines, 0) AS lines
FROM finals f FULL OUTER JOIN lined l ON f.id = l.game_id
WHERE f.id IS NULL OR l.game_id IS NULL
