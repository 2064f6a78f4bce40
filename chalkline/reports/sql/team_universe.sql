-- Every team that any dataset knows.
WITH names AS (
    SELECT team AS code, min(team_name) AS name FROM teams WHERE team <> '' GROUP BY team
), sides AS (
    SELECT * FROM (SELECT home_team AS code, * FROM games UNION ALL SELECT away_team, * FROM games)
    WHERE regexp_matches(code, '[^\s\p{Z}]')
), members AS (
    SELECT team AS code, player_id FROM rosters WHERE team <> ''
    UNION ALL
    SELECT recent_team, player_id FROM player_stats
    WHERE recent_team <> '' AND NOT EXISTS (SELECT 1 FROM rosters WHERE team <> '')
), codes AS (
    SELECT team AS code FROM teams WHERE team <> '' UNION SELECT code FROM members UNION SELECT code FROM sides
)
SELECT code AS team_code, coalesce(name, code) AS team_name FROM codes LEFT JOIN names USING (code)
