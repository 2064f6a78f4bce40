-- The headlines of every game's page.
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
), best AS (
    SELECT game_id, list(player_id ORDER BY place) AS player_ids FROM box GROUP BY game_id
), played AS (
    SELECT game_id, count(*) AS plays, list(play_id ORDER BY play_id)[:25] AS play_ids,
           round(sum(coalesce(epa, 0)) FILTER (posteam = g.home_team) * 1000) / 1000 + 0 AS home_epa,
           round(sum(coalesce(epa, 0)) FILTER (posteam = g.away_team) * 1000) / 1000 + 0 AS away_epa
    FROM pbp JOIN first_rows g USING (game_id) GROUP BY game_id
)
SELECT game_id, home_team, away_team, abs(home_score - away_score) AS margin, coalesce(plays, 0) AS plays,
       home_epa, away_epa, coalesce(play_ids, []) AS first_play_ids, coalesce(player_ids, []) AS top_player_ids
FROM first_rows LEFT JOIN played USING (game_id) LEFT JOIN best USING (game_id)
