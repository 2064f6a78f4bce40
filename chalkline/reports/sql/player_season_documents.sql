-- One text document per player and season.
WITH names AS (
    SELECT team AS code, min(team_name) AS name FROM teams WHERE team <> '' GROUP BY team
), clubs AS (
    SELECT player_id, season, list(coalesce(name, code) ORDER BY first_week, code) AS club_names
    FROM (SELECT player_id, season, recent_team AS code, min(week) AS first_week FROM player_stats GROUP BY ALL)
    LEFT JOIN names USING (code)
    WHERE code <> '' GROUP BY player_id, season
), totals AS (
    SELECT player_id, season, coalesce(min(player_name), player_id) AS player_name, count(*) AS games,
           nullif(max(upper(position)), '') AS position,
           first(week ORDER BY fantasy_points_ppr DESC, week)
               FILTER (week IS NOT NULL AND fantasy_points_ppr IS NOT NULL) AS best_week,
           coalesce(sum(passing_yards), 0)::BIGINT AS passing_yards,
           coalesce(sum(rushing_yards), 0)::BIGINT AS rushing_yards,
           coalesce(sum(receiving_yards), 0)::BIGINT AS receiving_yards
    FROM player_stats WHERE player_id IS NOT NULL AND season IS NOT NULL GROUP BY player_id, season
)
SELECT player_id, season, player_name, coalesce(club_names, []) AS team_names, games,
       passing_yards, rushing_yards, receiving_yards, best_week,
       concat_ws(chr(10), player_name || ' in the ' || season || ' season', 'Position: ' || position,
                 'Played for: ' || array_to_string(club_names, ', '), 'Games: ' || games,
                 'Passing yards: ' || passing_yards, 'Rushing yards: ' || rushing_yards,
                 'Receiving yards: ' || receiving_yards, 'Best fantasy week: ' || best_week) AS document
FROM totals LEFT JOIN clubs USING (player_id, season)
