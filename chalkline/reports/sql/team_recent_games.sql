-- Each team's twelve latest games.
WITH sides AS (
    SELECT * FROM (SELECT home_team AS code, * FROM games UNION ALL SELECT away_team, * FROM games)
    WHERE regexp_matches(code, '[^\s\p{Z}]')
)
SELECT code AS team_code,
       row_number() OVER (
           PARTITION BY code ORDER BY season DESC, week DESC, game_id, home_team, away_team, home_score, away_score
       )::INT AS rank,
       game_id, season, week, home_team, away_team, home_score, away_score,
       CASE WHEN home_score > away_score THEN coalesce(home_team, '')
            WHEN home_score < away_score THEN coalesce(away_team, '') END AS winner_team,
       abs(home_score - away_score) AS margin
FROM (SELECT DISTINCT code FROM sides) JOIN games ON code = home_team OR code = away_team
QUALIFY rank <= 12
