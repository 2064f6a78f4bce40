-- Every game with names, matchup, score text, winner and margin.
WITH names AS (
    SELECT team AS code, min(team_name) AS name FROM teams WHERE team <> '' GROUP BY team
)
SELECT game_id, season, season_type, week, home_team, away_team, home_score, away_score, status, gameday,
       gametime AS kickoff, stadium AS venue,
       coalesce(h.name, home_team, '') AS home_team_name,
       coalesce(a.name, away_team, '') AS away_team_name,
       regexp_replace(concat(away_team, ' @ ', home_team), '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS matchup,
       if(home_score IS NULL AND away_score IS NULL, '', trim(concat(away_score, ' - ', home_score)))
           AS score_display,
       CASE WHEN home_score > away_score THEN coalesce(home_team, '')
            WHEN home_score < away_score THEN coalesce(away_team, '') END AS winner_team,
       CASE WHEN home_score > away_score AND home_team <> '' THEN home_team_name
            WHEN home_score < away_score AND away_team <> '' THEN away_team_name END AS winner_team_name,
       abs(home_score - away_score) AS margin
FROM games LEFT JOIN names h ON h.code = home_team LEFT JOIN names a ON a.code = away_team
