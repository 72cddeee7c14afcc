-- Flat box-score records of the latest usable fetch of every page; nested fields become prefixed columns.
WITH usable AS (
  SELECT * FROM stat_pages WHERE http_status = 200 AND json_valid(body) AND json_type(body, '$.data') = 'ARRAY'
), latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY crawl_id, page ORDER BY fetched_at DESC, fetch_id DESC) AS rn FROM usable
  ) WHERE rn = 1
), recs AS (
  SELECT crawl_id, page, CAST(generate_subscripts(json_extract(body, '$.data[*]'), 1) - 1 AS INTEGER) AS pos,
    unnest(json_extract(body, '$.data[*]')) AS r
  FROM latest
)
SELECT
    crawl_id,
    page,
    pos,
    CAST(json_extract(r, '$.id') AS BIGINT) AS id,
    CAST(json_extract(r, '$.ast') AS DOUBLE) AS ast,
    CAST(json_extract(r, '$.blk') AS DOUBLE) AS blk,
    CAST(json_extract(r, '$.dreb') AS DOUBLE) AS dreb,
    CAST(json_extract(r, '$.fg3a') AS DOUBLE) AS fg3a,
    CAST(json_extract(r, '$.fg3m') AS DOUBLE) AS fg3m,
    CAST(json_extract(r, '$.fga') AS DOUBLE) AS fga,
    CAST(json_extract(r, '$.fgm') AS DOUBLE) AS fgm,
    CAST(json_extract(r, '$.fta') AS DOUBLE) AS fta,
    CAST(json_extract(r, '$.ftm') AS DOUBLE) AS ftm,
    CAST(json_extract(r, '$.oreb') AS DOUBLE) AS oreb,
    CAST(json_extract(r, '$.pf') AS DOUBLE) AS pf,
    CAST(json_extract(r, '$.pts') AS DOUBLE) AS pts,
    CAST(json_extract(r, '$.reb') AS DOUBLE) AS reb,
    CAST(json_extract(r, '$.stl') AS DOUBLE) AS stl,
    CAST(json_extract(r, '$.turnover') AS DOUBLE) AS turnover,
    CAST(json_extract(r, '$.fg3_pct') AS DOUBLE) AS fg3_pct,
    CAST(json_extract(r, '$.fg_pct') AS DOUBLE) AS fg_pct,
    CAST(json_extract(r, '$.ft_pct') AS DOUBLE) AS ft_pct,
    json_extract_string(r, '$.min') AS min,
    CAST(json_extract(r, '$.game.id') AS BIGINT) AS game_id,
    json_extract_string(r, '$.game.date') AS game_date,
    CAST(json_extract(r, '$.game.home_team_id') AS BIGINT) AS game_home_team_id,
    CAST(json_extract(r, '$.game.home_team_score') AS BIGINT) AS game_home_team_score,
    CAST(json_extract(r, '$.game.period') AS BIGINT) AS game_period,
    CAST(json_extract(r, '$.game.postseason') AS BOOLEAN) AS game_postseason,
    CAST(json_extract(r, '$.game.season') AS BIGINT) AS game_season,
    json_extract_string(r, '$.game.status') AS game_status,
    json_extract_string(r, '$.game.time') AS game_time,
    CAST(json_extract(r, '$.game.visitor_team_id') AS BIGINT) AS game_visitor_team_id,
    CAST(json_extract(r, '$.game.visitor_team_score') AS BIGINT) AS game_visitor_team_score,
    CAST(json_extract(r, '$.player.id') AS BIGINT) AS player_id,
    json_extract_string(r, '$.player.first_name') AS player_first_name,
    json_extract_string(r, '$.player.last_name') AS player_last_name,
    json_extract_string(r, '$.player.position') AS player_position,
    CAST(json_extract(r, '$.player.height_feet') AS DOUBLE) AS player_height_feet,
    CAST(json_extract(r, '$.player.height_inches') AS DOUBLE) AS player_height_inches,
    CAST(json_extract(r, '$.player.weight_pounds') AS DOUBLE) AS player_weight_pounds,
    CAST(json_extract(r, '$.player.team_id') AS BIGINT) AS player_team_id,
    CAST(json_extract(r, '$.team.id') AS BIGINT) AS team_id,
    json_extract_string(r, '$.team.abbreviation') AS team_abbreviation,
    json_extract_string(r, '$.team.city') AS team_city,
    json_extract_string(r, '$.team.conference') AS team_conference,
    json_extract_string(r, '$.team.division') AS team_division,
    json_extract_string(r, '$.team.full_name') AS team_full_name,
    json_extract_string(r, '$.team.name') AS team_name
FROM recs
