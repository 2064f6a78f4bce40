-- Up to twelve players per side out of each game's 24 best lines.
WITH names AS (
    SELECT team AS code, min(team_name) AS name FROM teams WHERE team <> '' GROUP BY team
), first_rows AS (
    SELECT * FROM games
    QUALIFY row_number() OVER (
        PARTITION BY game_id ORDER BY season DESC, week DESC, home_team, away_team, home_score, away_score) = 1
), box AS (
    SELECT game_id, home_team, away_team, s.*,
           row_number() OVER (
               PARTITION BY game_id
               ORDER BY fantasy_points_ppr DESC, player_name, player_id, recent_team, position,
                        passing_yards, rushing_yards, receiving_yards)::INT AS place
    FROM first_rows g
    JOIN player_stats s ON s.season = g.season AND s.week = g.week AND recent_team IN (home_team, away_team)
    QUALIFY place <= 24
), by_side AS (
    SELECT 'home' AS side, * FROM box WHERE recent_team = home_team
    UNION ALL SELECT 'away', * FROM box WHERE recent_team = away_team
)
SELECT game_id, side, row_number() OVER (PARTITION BY game_id, side ORDER BY place)::INT AS rank,
       recent_team AS team_code, coalesce(name, recent_team) AS team_name,
       player_id, player_name, fantasy_points_ppr
FROM by_side LEFT JOIN names ON code = recent_team
WHERE recent_team <> '' QUALIFY rank <= 12
