-- Each week's games and distinct teams.
SELECT season, week, count(*) AS games,
       len(list_distinct(list(nullif(home_team, '')) || list(nullif(away_team, '')))) AS teams
FROM games WHERE season IS NOT NULL AND week IS NOT NULL GROUP BY season, week
