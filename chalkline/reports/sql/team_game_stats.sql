-- Each team's offensive figures per game and per season.
WITH settled AS (
    SELECT * FROM (SELECT DISTINCT * FROM pbp) QUALIFY count(*) OVER (PARTITION BY game_id, play_id) = 1
)
SELECT posteam AS team_code, season, game_id, count(*) AS plays, coalesce(sum(yards_gained), 0)::BIGINT AS yards,
       avg((epa > 0)::INT) AS success_rate,
       count(*) FILTER (interception = 1 OR fumble_lost = 1) AS turnovers,
       count(*) FILTER (sack = 1) AS sacks,
       avg(if(first_down = 1, 1, 0)) FILTER (down = 3) AS third_down_rate,
       count(DISTINCT drive || '/' || game_id) FILTER (yardline_100 <= 20) AS red_zone_drives
FROM settled
WHERE play_type IN ('pass', 'run') AND season IS NOT NULL AND down IS NOT NULL AND posteam <> ''
GROUP BY posteam, season, ROLLUP (game_id)
