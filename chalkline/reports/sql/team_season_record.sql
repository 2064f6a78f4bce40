-- Every team's record and points in every season.
WITH names AS (
    SELECT team AS code, min(team_name) AS name FROM teams WHERE team <> '' GROUP BY team
), sides AS (
    SELECT * FROM (SELECT home_team AS code, * FROM games UNION ALL SELECT away_team, * FROM games)
    WHERE regexp_matches(code, '[^\s\p{Z}]')
), played AS (
    SELECT code, games.*,
           (code = home_team AND home_score > away_score) OR (code = away_team AND away_score > home_score) AS won,
           (code = home_team AND home_score < away_score) OR (code = away_team AND away_score < home_score) AS lost,
           if(code = home_team, home_score, away_score) AS scored,
           if(code = home_team, away_score, home_score) AS conceded
    FROM (SELECT DISTINCT code FROM sides) JOIN games ON code = home_team OR code = away_team
)
SELECT code AS team_code, season, coalesce(name, code) AS team_name, count(*) AS games,
       count(*) FILTER (won) AS wins, count(*) FILTER (lost) AS losses,
       sum(scored)::BIGINT AS points_for, sum(conceded)::BIGINT AS points_against
FROM played LEFT JOIN names USING (code)
GROUP BY code, season, name
