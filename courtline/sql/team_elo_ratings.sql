-- Elo ratings replayed over final games in (date, id) order, from 1500 with K = 20.
WITH RECURSIVE usable AS (
  SELECT * FROM game_pages
  WHERE http_status = 200 AND json_valid(body) AND json_type(body, '$.data') = 'ARRAY'
),
recs AS (
  SELECT fetch_id, fetched_at, crawl_id, page,
    CAST(generate_subscripts(json_extract(body, '$.data[*]'), 1) - 1 AS INTEGER) AS pos,
    unnest(json_extract(body, '$.data[*]')) AS r
  FROM usable
),
flat AS (
  SELECT fetch_id, fetched_at, crawl_id, page, pos,
    CAST(json_extract(r, '$.id') AS BIGINT) AS id,
    CAST(json_extract_string(r, '$.date') AS TIMESTAMP) AS date,
    CAST(json_extract(r, '$.season') AS BIGINT) AS season,
    json_extract_string(r, '$.status') AS status,
    CAST(json_extract(r, '$.period') AS BIGINT) AS period,
    CAST(json_extract(r, '$.postseason') AS BOOLEAN) AS postseason,
    CAST(json_extract(r, '$.home_team_score') AS BIGINT) AS home_team_score,
    CAST(json_extract(r, '$.visitor_team_score') AS BIGINT) AS visitor_team_score,
    CAST(json_extract(r, '$.home_team.id') AS BIGINT) AS home_team_id,
    json_extract_string(r, '$.home_team.abbreviation') AS home_team_abbreviation,
    json_extract_string(r, '$.home_team.full_name') AS home_team_full_name,
    CAST(json_extract(r, '$.visitor_team.id') AS BIGINT) AS visitor_team_id,
    json_extract_string(r, '$.visitor_team.abbreviation') AS visitor_team_abbreviation,
    json_extract_string(r, '$.visitor_team.full_name') AS visitor_team_full_name
  FROM recs
),
current_games AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, fetch_id DESC, pos DESC) AS rn,
      count(*) OVER (PARTITION BY id) AS records
    FROM flat
  ) WHERE rn = 1
), finals AS (
  SELECT * FROM current_games WHERE status = 'Final'
), g AS (
  SELECT CAST(row_number() OVER (ORDER BY date, id) AS BIGINT) AS n, home_team_id AS h, visitor_team_id AS v,
    CAST(CASE WHEN home_team_score > visitor_team_score THEN 1.0
              WHEN home_team_score < visitor_team_score THEN 0.0 ELSE 0.5 END AS DOUBLE) AS res
  FROM finals WHERE home_team_id IS NOT NULL AND visitor_team_id IS NOT NULL
), size AS (
  SELECT CAST(greatest(max(h), max(v)) AS BIGINT) AS k FROM g
), replay(n, ratings, peaks, counts) AS (
  SELECT CAST(0 AS BIGINT), list_transform(range(k), lambda i: CAST(1500 AS DOUBLE)), list_transform(range(k), lambda i: CAST(-1e300 AS DOUBLE)),
    list_transform(range(k), lambda i: CAST(0 AS BIGINT))
  FROM size
  UNION ALL
  SELECT r.n + 1,
    list_transform(range(1, len(r.ratings) + 1), lambda i: CASE
      WHEN i = g.h THEN r.ratings[g.h] + 20 * (g.res - 1 / (1 + pow(10, (r.ratings[g.v] - r.ratings[g.h]) / 400)))
      WHEN i = g.v THEN r.ratings[g.v] - 20 * (g.res - 1 / (1 + pow(10, (r.ratings[g.v] - r.ratings[g.h]) / 400)))
      ELSE r.ratings[i] END),
    list_transform(range(1, len(r.ratings) + 1), lambda i: CASE
      WHEN i = g.h THEN greatest(r.peaks[g.h], r.ratings[g.h] + 20 * (g.res - 1 / (1 + pow(10, (r.ratings[g.v] - r.ratings[g.h]) / 400))))
      WHEN i = g.v THEN greatest(r.peaks[g.v], r.ratings[g.v] - 20 * (g.res - 1 / (1 + pow(10, (r.ratings[g.v] - r.ratings[g.h]) / 400))))
      ELSE r.peaks[i] END),
    list_transform(range(1, len(r.ratings) + 1), lambda i: CASE WHEN i = g.h OR i = g.v THEN r.counts[i] + 1 ELSE r.counts[i] END)
  FROM replay r JOIN g ON g.n = r.n + 1
), final AS (
  SELECT * FROM replay ORDER BY n DESC LIMIT 1
)
SELECT CAST(t AS BIGINT) AS team_id, counts[t] AS games, ratings[t] AS rating, peaks[t] AS peak_rating
FROM final, range(1, len(final.ratings) + 1) AS teams(t)
WHERE counts[t] > 0
