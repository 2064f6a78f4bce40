-- Every drive, described by its first and last snap.
WITH settled AS (
    SELECT * FROM (SELECT DISTINCT * FROM pbp) QUALIFY count(*) OVER (PARTITION BY game_id, play_id) = 1
), drives AS (
    SELECT game_id, drive, min(play_id) AS first_id, max(play_id) AS last_id, count(*) AS plays,
           coalesce(sum(yards_gained), 0)::BIGINT AS yards
    FROM settled WHERE drive IS NOT NULL AND down IS NOT NULL GROUP BY game_id, drive
)
SELECT d.game_id, d.drive, f.posteam, f.qtr AS start_qtr, f.yardline_100 AS start_yards_to_goal,
       l.qtr AS end_qtr, l.yardline_100 AS end_yards_to_goal, plays, yards AS yards_gained,
       f.game_seconds_remaining - l.game_seconds_remaining AS time_of_possession_sec,
       CASE WHEN l.safety = 1 THEN 'SAFETY' WHEN l.interception = 1 THEN 'INT'
            WHEN l.fumble_lost = 1 THEN 'FUMBLE' WHEN l.touchdown = 1 THEN 'TD'
            WHEN l.field_goal_result = 'made' THEN 'FG' WHEN l.play_type = 'field_goal' THEN 'MISSED_FG'
            WHEN l.play_type = 'punt' THEN 'PUNT' WHEN l.down = 4 AND l.first_down = 0 THEN 'DOWNS'
            WHEN l.qtr = 2 THEN 'END_HALF' WHEN l.qtr >= 4 THEN 'END_GAME' ELSE 'UNKNOWN' END AS result
FROM drives d
JOIN settled f ON f.game_id = d.game_id AND f.play_id = first_id
JOIN settled l ON l.game_id = d.game_id AND l.play_id = last_id
