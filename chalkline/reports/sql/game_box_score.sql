-- The 24 best player lines of every game.
WITH first_rows AS (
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
)
SELECT game_id, place AS rank, player_id, player_name, recent_team, position,
       passing_yards, rushing_yards, receiving_yards, fantasy_points_ppr
FROM box
