-- The home side's win probability per play, and each game's biggest swing.
WITH settled AS (
    SELECT * FROM (SELECT DISTINCT * FROM pbp) QUALIFY count(*) OVER (PARTITION BY game_id, play_id) = 1
), curve AS (
    SELECT game_id, play_id, qtr, game_seconds_remaining, if(posteam = home_team, wp, 1 - wp) AS home_wp
    FROM settled WHERE wp BETWEEN 0 AND 1 AND posteam IN (home_team, away_team)
), swings AS (
    SELECT *, home_wp - lag(home_wp) OVER (PARTITION BY game_id ORDER BY play_id) AS swing FROM curve
)
SELECT *, swing IS NOT NULL
          AND row_number() OVER (PARTITION BY game_id ORDER BY abs(swing) DESC, play_id) = 1 AS is_biggest_swing
FROM swings
