-- Every known team with its numbers of games, weeks and players, searched for 'ER'.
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
SELECT c.code AS team_code,
       coalesce(name, c.code) AS team_name,
       (SELECT count(*) FROM sides s WHERE s.code = c.code) AS games_visible,
       (SELECT count(DISTINCT season || '/' || week) FROM sides s WHERE s.code = c.code) AS weeks_visible,
       (SELECT count(DISTINCT player_id) FROM members m WHERE m.code = c.code) AS players_visible,
       contains(lower(c.code || ' ' || coalesce(name, c.code)), 'er') AS is_match
FROM codes c LEFT JOIN names USING (code)
