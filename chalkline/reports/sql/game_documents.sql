-- One text document per game.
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
), timeline AS (
    SELECT game_id, list(play_id ORDER BY play_id) AS ids,
           string_agg(scoring_type || ': ' || play_desc, chr(10) ORDER BY play_id) AS lines
    FROM scored GROUP BY game_id
), key_plays AS (
    SELECT game_id, list(play_id ORDER BY place) AS ids, string_agg(play_desc, chr(10) ORDER BY place) AS lines
    FROM (
        SELECT *, row_number() OVER (PARTITION BY game_id ORDER BY abs(wpa) DESC, play_id) AS place
        FROM settled WHERE isfinite(wpa)
    )
    WHERE place <= 3 GROUP BY game_id
), found AS (
    SELECT game_id, min(season) AS season, min(week) AS week, min(home_team) AS home, min(away_team) AS away
    FROM settled GROUP BY game_id
)
SELECT game_id, coalesce(h.name, home) AS home_name, coalesce(a.name, away) AS away_name,
       coalesce(timeline.ids, []) AS scoring_play_ids, coalesce(key_plays.ids, []) AS key_play_ids,
       concat_ws(chr(10), 'Game ' || game_id, 'Away: ' || away_name, 'Home: ' || home_name,
                 'Season ' || season || ', week ' || week,
                 'Scoring plays:', timeline.lines, 'Key plays:', key_plays.lines) AS document
FROM found LEFT JOIN timeline USING (game_id) LEFT JOIN key_plays USING (game_id)
LEFT JOIN names h ON h.code = home LEFT JOIN names a ON a.code = away
