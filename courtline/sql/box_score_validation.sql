-- One row per landed row and broken stat-line rule; a rule is checked only when all its values are present.
WITH checks AS (
  SELECT id, source_file, game_id, player_id, unnest([
    CASE WHEN NOT isnan(fgm) AND NOT isnan(fga) AND fgm > fga THEN 'made_le_attempts' END,
    CASE WHEN NOT isnan(fg3m) AND NOT isnan(fg3a) AND fg3m > fg3a THEN 'threes_le_attempts' END,
    CASE WHEN NOT isnan(ftm) AND NOT isnan(fta) AND ftm > fta THEN 'free_throws_le_attempts' END,
    CASE WHEN NOT isnan(fg3m) AND NOT isnan(fgm) AND fg3m > fgm THEN 'threes_le_made' END,
    CASE WHEN NOT isnan(reb) AND NOT isnan(oreb) AND NOT isnan(dreb) AND reb <> oreb + dreb THEN 'rebounds_add_up' END,
    CASE WHEN NOT isnan(pts) AND NOT isnan(fgm) AND NOT isnan(fg3m) AND NOT isnan(ftm) AND pts <> 2 * fgm + fg3m + ftm
         THEN 'points_add_up' END,
    CASE WHEN NOT (isnan(ast) OR isnan(blk) OR isnan(dreb) OR isnan(fg3a) OR isnan(fg3m) OR isnan(fga) OR isnan(fgm)
                   OR isnan(fta) OR isnan(ftm) OR isnan(oreb) OR isnan(pf) OR isnan(pts) OR isnan(reb) OR isnan(stl)
                   OR isnan(turnover))
          AND least(ast, blk, dreb, fg3a, fg3m, fga, fgm, fta, ftm, oreb, pf, pts, reb, stl, turnover) < 0
          AND ast IS NOT NULL AND blk IS NOT NULL AND dreb IS NOT NULL AND fg3a IS NOT NULL AND fg3m IS NOT NULL
          AND fga IS NOT NULL AND fgm IS NOT NULL AND fta IS NOT NULL AND ftm IS NOT NULL AND oreb IS NOT NULL
          AND pf IS NOT NULL AND pts IS NOT NULL AND reb IS NOT NULL AND stl IS NOT NULL AND turnover IS NOT NULL
         THEN 'non_negative' END,
    CASE WHEN NOT (isnan(fg_pct) OR isnan(fg3_pct) OR isnan(ft_pct))
          AND (fg_pct NOT BETWEEN 0 AND 1 OR fg3_pct NOT BETWEEN 0 AND 1 OR ft_pct NOT BETWEEN 0 AND 1)
         THEN 'pct_in_range' END
  ]) AS rule
  FROM box_scores
)
SELECT id, source_file, game_id, player_id, rule FROM checks WHERE rule IS NOT NULL
