-- The values offered by the explorers' filters.
WITH names AS (
    SELECT team AS code, min(team_name) AS name FROM teams WHERE team <> '' GROUP BY team
), sides AS (
    SELECT * FROM (SELECT home_team AS code, * FROM games UNION ALL SELECT away_team, * FROM games)
    WHERE regexp_matches(code, '[^\s\p{Z}]')
), codes AS (
    SELECT team AS code FROM teams WHERE team <> ''
    UNION SELECT team FROM rosters WHERE team <> ''
    UNION SELECT code FROM sides
), offered AS (
    SELECT 'games' AS explorer, 'season' AS facet, season::TEXT AS value, -season AS number FROM games
    UNION SELECT 'games', 'week', week::TEXT, week FROM games
    UNION SELECT 'games', 'season_type', season_type, 0 FROM games
    UNION SELECT 'games', 'team', code, 0 FROM codes
    UNION SELECT 'players', 'season', season::TEXT, -season FROM player_stats
    UNION SELECT 'players', 'position', position, 0 FROM player_stats
    UNION SELECT 'players', 'team', recent_team, 0 FROM player_stats
)
SELECT explorer, facet, value, row_number() OVER (PARTITION BY explorer, facet ORDER BY number, value)::INT AS rank,
       if(facet = 'team', coalesce(name, value), value) AS label
FROM offered LEFT JOIN names ON code = value WHERE value IS NOT NULL
