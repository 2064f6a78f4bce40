-- Weekly yardage that disagrees with the plays.
WITH settled AS (
    SELECT * FROM (SELECT DISTINCT * FROM pbp) QUALIFY count(*) OVER (PARTITION BY game_id, play_id) = 1
), credited AS (
    SELECT *, 'passing_yards' AS metric, passer_player_id AS player_id FROM settled WHERE complete_pass = 1
    UNION ALL SELECT *, 'receiving_yards', receiver_player_id FROM settled WHERE complete_pass = 1
    UNION ALL SELECT *, 'rushing_yards', rusher_player_id FROM settled
), from_plays AS (
    SELECT season, season_type, week, player_id, metric, coalesce(sum(yards_gained), 0)::BIGINT AS play_yards
    FROM credited WHERE season || season_type || week || player_id IS NOT NULL GROUP BY ALL
), by_metric AS (
    SELECT *, 'passing_yards' AS metric, passing_yards::DOUBLE AS value FROM player_stats
    UNION ALL SELECT *, 'rushing_yards', rushing_yards FROM player_stats
    UNION ALL SELECT *, 'receiving_yards', receiving_yards FROM player_stats
    UNION ALL SELECT *, 'fantasy_points_ppr', fantasy_points_ppr FROM player_stats
), reported AS (
    SELECT season, season_type, week, player_id, metric, max(value)::INT AS reported_yards
    FROM by_metric WHERE metric <> 'fantasy_points_ppr' GROUP BY ALL
)
SELECT *, if(reported_yards IS NULL, 'missing', 'differs') AS verdict
FROM from_plays LEFT JOIN reported USING (season, season_type, week, player_id, metric)
WHERE play_yards IS DISTINCT FROM reported_yards
