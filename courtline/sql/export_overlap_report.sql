-- Profile of each export file.
WITH per_file AS (
  SELECT source_file, count(*) AS rows, count(DISTINCT id) AS distinct_ids,
    count(*) FILTER (WHERE game_status IS DISTINCT FROM 'Final') AS live_rows,
    min(game_season) AS first_season, max(game_season) AS last_season
  FROM box_scores GROUP BY 1
), whole AS (
  SELECT source_file, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM box_scores) GROUP BY 1
), pairs AS (
  SELECT DISTINCT source_file, id FROM box_scores
), shared AS (
  SELECT p.source_file, count(*) FILTER (WHERE f.n > 1) AS shared_ids
  FROM pairs p JOIN (SELECT id, count(*) AS n FROM pairs GROUP BY id) f USING (id) GROUP BY 1
)
SELECT source_file, rows, distinct_ids, rows - distinct_rows AS exact_repeats, shared_ids, live_rows, first_season, last_season
FROM per_file JOIN whole USING (source_file) JOIN shared USING (source_file)
