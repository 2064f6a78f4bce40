-- The list of games as told by the plays.
WITH names AS (
    SELECT team AS code, min(team_name) AS name FROM teams WHERE team <> '' GROUP BY team
), found AS (
    SELECT game_id, season, week, min(home_team) AS home_team, min(away_team) AS away_team FROM pbp GROUP BY ALL
)
SELECT found.*,
       coalesce(h.name, home_team, '') AS home_team_name,
       coalesce(a.name, away_team, '') AS away_team_name,
       regexp_replace(concat(away_team, ' @ ', home_team), '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS matchup
FROM found LEFT JOIN names h ON h.code = home_team LEFT JOIN names a ON a.code = away_team
