-- The teams each player has played for, most recent first.
WITH names AS (
    SELECT team AS code, min(team_name) AS name FROM teams WHERE team <> '' GROUP BY team
)
SELECT player_id, recent_team AS team_code, coalesce(name, recent_team) AS team_name,
       min(season) AS first_season, max(season) AS last_season, count(*) AS weekly_rows,
       row_number() OVER (PARTITION BY player_id ORDER BY max(season) DESC, recent_team)::INT AS rank
FROM player_stats LEFT JOIN names ON code = recent_team
WHERE player_id IS NOT NULL GROUP BY player_id, recent_team, name
