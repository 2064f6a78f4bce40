-- Each game's scores, with conversions merged into their touchdowns.
WITH names AS (
    SELECT team AS code, min(team_name) AS name FROM teams WHERE team <> '' GROUP BY team
), settled AS (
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
), marked AS (
    SELECT *, coalesce(scoring_type IN ('XP', '2P') AND lag(scoring_type) OVER game = 'TD'
                       AND lag(scoring_team) OVER game = scoring_team, false) AS merged
    FROM scored WINDOW game AS (PARTITION BY game_id ORDER BY play_id)
), converted AS (
    SELECT *, if(lead(merged) OVER game, lead(scoring_type) OVER game, NULL) AS conversion,
           points + if(lead(merged) OVER game, lead(points) OVER game, 0) AS worth
    FROM marked WINDOW game AS (PARTITION BY game_id ORDER BY play_id)
)
SELECT game_id, row_number() OVER (PARTITION BY game_id ORDER BY play_id)::INT AS seq, play_id, scoring_team,
       coalesce(name, scoring_team) AS team_name, scoring_type, conversion, worth AS points,
       sum(worth) OVER (PARTITION BY game_id, scoring_team ORDER BY play_id)::BIGINT AS team_total
FROM converted LEFT JOIN names ON code = scoring_team WHERE NOT merged
