-- Each game's scoring plays and scoreboard against its final score.
WITH settled AS (
    SELECT * FROM (SELECT DISTINCT * FROM pbp) QUALIFY count(*) OVER (PARTITION BY game_id, play_id) = 1
), scored AS (
    SELECT *,
           CASE scoring_type WHEN 'SAFETY' THEN defteam WHEN 'TD' THEN coalesce(td_team, posteam)
                ELSE posteam END AS scoring_team,
           CASE scoring_type WHEN 'TD' THEN 6 WHEN 'FG' THEN 3 WHEN 'XP' THEN 1 ELSE 2 END AS points
    FROM (
        SELECT *,
               CASE WHEN safety = 1 THEN 'SAFETY' WHEN touchdown = 1 THEN 'TD'
                    WHEN field_goal_result = 'made' THEN 'FG' WHEN extra_point_result = 'good' THEN 'XP'
                    WHEN two_point_conv_result = 'success' THEN '2P' END AS scoring_type
        FROM settled
    )
    WHERE scoring_type IS NOT NULL
), results AS (
    SELECT * FROM (
        SELECT DISTINCT game_id, home_team, away_team, home_score, away_score FROM games
        WHERE lower(status) = 'final' AND home_team || away_team || home_score || away_score IS NOT NULL
    )
    QUALIFY count(*) OVER (PARTITION BY game_id) = 1
), events AS (
    SELECT r.game_id,
           coalesce(sum(points) FILTER (scoring_team = r.home_team), 0)::BIGINT AS event_home,
           coalesce(sum(points) FILTER (scoring_team = r.away_team), 0)::BIGINT AS event_away
    FROM results r LEFT JOIN scored USING (game_id) GROUP BY r.game_id
), boards AS (
    SELECT game_id, arg_max(total_home_score, play_id) AS board_home, arg_max(total_away_score, play_id) AS board_away,
           list(total_home_score + total_away_score ORDER BY play_id) AS sums
    FROM settled WHERE total_home_score + total_away_score IS NOT NULL GROUP BY game_id
)
SELECT game_id, home_score, away_score, event_home, event_away, board_home, board_away,
       coalesce(sums = list_sort(sums), true) AS monotonic,
       CASE WHEN home_score IS NULL THEN 'no_result'
            WHEN monotonic AND event_home = home_score AND event_away = away_score
                 AND board_home = home_score AND board_away = away_score THEN 'ok'
            ELSE 'conflict' END AS verdict
FROM (SELECT DISTINCT game_id FROM settled)
LEFT JOIN results USING (game_id) LEFT JOIN events USING (game_id) LEFT JOIN boards USING (game_id)
