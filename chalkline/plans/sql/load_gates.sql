-- The size and key gates of each delivered table.
WITH staged(dataset, staged_rows, min_rows, key_columns) AS (
    SELECT 'games', count(*), 1000, 'game_id' FROM games
    UNION ALL SELECT 'teams', count(*), 100, 'season,team' FROM teams
    UNION ALL SELECT 'pbp', count(*), 10000, 'game_id,play_id' FROM pbp
    UNION ALL SELECT 'player_stats', count(*), 10000, 'season,season_type,week,player_id' FROM player_stats
    UNION ALL SELECT 'team_week_stats', count(*), 10000, NULL FROM team_week_stats
)
SELECT dataset, staged_rows, min_rows::BIGINT AS min_rows, staged_rows >= min_rows AS size_ok, key_columns,
       size_ok AND key_columns IS NOT NULL AS passed
FROM staged
