-- Games per season, type and week, from the schedule and from the plays.
SELECT 'games' AS basis, season, season_type, week, count(*) AS games FROM games GROUP BY ALL
UNION ALL
SELECT 'plays', season, NULL, week, count(DISTINCT game_id) FROM pbp GROUP BY season, week
