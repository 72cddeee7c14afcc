-- Running home and visitor rates (of the home-win outcome), hunt flags and calendar weights from 2020.
WITH usable AS (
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
), joined AS (
  SELECT g.id, g.date, g.home_team_id, g.visitor_team_id, t.id AS team_id, g.home_team_score, g.visitor_team_score,
    CASE WHEN g.home_team_score > g.visitor_team_score THEN 1 ELSE 0 END AS outcome,
    CASE WHEN g.visitor_team_score > g.home_team_score THEN 1 ELSE 0 END AS visitor_outcome
  FROM current_games g JOIN team_list t ON g.home_team_id = t.id
  WHERE g.date >= TIMESTAMP '2020-01-01'
), rates AS (
  SELECT *,
    avg(outcome) OVER (PARTITION BY home_team_id ORDER BY date, id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS hp,
    avg(outcome) OVER (PARTITION BY visitor_team_id ORDER BY date, id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS vp,
    CAST(floor(epoch_us(TIMESTAMP '2025-04-15') - epoch_us(date)) // 86400000000 AS BIGINT) AS days
  FROM joined
)
SELECT id, date, home_team_id, visitor_team_id, team_id, home_team_score, visitor_team_score,
  CAST(year(date) AS INTEGER) AS season, CAST(outcome AS INTEGER) AS outcome,
  hp AS home_seasonal_win_percentage, vp AS visitor_seasonal_win_percentage,
  CASE WHEN hp >= 0.5 THEN 1 ELSE 0 END AS home_in_playoff_hunt,
  CASE WHEN vp >= 0.5 THEN 1 ELSE 0 END AS visitor_in_playoff_hunt,
  CASE WHEN month(date) >= 4 THEN 1 ELSE 0 END AS is_playoff,
  days AS days_remaining, greatest(0.0, 1 - days / 365.0) AS late_season_weight,
  hp AS team_win_percentage, CASE WHEN hp >= 0.5 THEN 1 ELSE 0 END AS in_playoff_hunt,
  greatest(0.0, 1 - days / 365.0) * CASE WHEN hp >= 0.5 THEN 1 ELSE 0 END AS late_playoff_weight
FROM rates
