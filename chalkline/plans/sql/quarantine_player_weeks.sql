-- The weekly rows that fail a check.
WITH checked AS (
    SELECT season, season_type, week, player_id,
           [if(player_id IS NULL OR season IS NULL, 'missing_key', NULL),
            if(count(*) OVER (PARTITION BY season, season_type, week, player_id) > 1, 'duplicate_key', NULL),
            if(completions > attempts, 'completions', NULL),
            if(fg_made > fg_att, 'field_goals', NULL),
            if(pat_made > pat_att, 'extra_points', NULL),
            if(passing_yards < 0 OR receiving_yards < 0, 'negative_yards', NULL)] AS results
    FROM player_stats
), failed AS (
    SELECT *, [name FOR name IN results IF name IS NOT NULL] AS checks_failed FROM checked
)
SELECT season, season_type, week, player_id, checks_failed[1] AS reason_code, checks_failed
FROM failed WHERE len(checks_failed) > 0
