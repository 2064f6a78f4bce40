-- Every player's weekly rows, newest first.
SELECT player_id,
       row_number() OVER (
           PARTITION BY player_id
           ORDER BY season DESC, week DESC, recent_team, position,
                    passing_yards, rushing_yards, receiving_yards, fantasy_points_ppr) AS seq,
       season, week, recent_team, position, passing_yards, rushing_yards, receiving_yards, fantasy_points_ppr
FROM player_stats WHERE player_id IS NOT NULL
