-- The one name of each listed team.
SELECT team AS team_code, coalesce(min(team_name), team) AS team_name FROM teams WHERE team <> '' GROUP BY team
