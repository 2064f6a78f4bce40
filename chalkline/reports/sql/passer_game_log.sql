-- Each passer's line in each game.
WITH settled AS (
    SELECT * FROM (SELECT DISTINCT * FROM pbp) QUALIFY count(*) OVER (PARTITION BY game_id, play_id) = 1
)
SELECT passer_player_id AS player_id, game_id, min(season) AS season, min(week) AS week,
       count(*) FILTER (sack IS DISTINCT FROM 1) AS attempts,
       count(*) FILTER (complete_pass = 1) AS completions,
       coalesce(sum(yards_gained) FILTER (complete_pass = 1), 0)::BIGINT AS passing_yards,
       count(*) FILTER (complete_pass = 1 AND touchdown = 1 AND (td_team <> posteam) IS NOT TRUE) AS passing_tds,
       count(*) FILTER (interception = 1) AS interceptions,
       count(*) FILTER (sack = 1) AS sacks,
       avg(epa) AS epa_per_dropback
FROM settled WHERE passer_player_id IS NOT NULL GROUP BY passer_player_id, game_id
