-- The keys that occur more than once.
WITH scored AS (
    SELECT *,
           CASE scoring_type WHEN 'SAFETY' THEN defteam WHEN 'TD' THEN coalesce(td_team, posteam)
                ELSE posteam END AS scoring_team,
           CASE scoring_type WHEN 'TD' THEN 6 WHEN 'FG' THEN 3 WHEN 'XP' THEN 1 ELSE 2 END AS points
    FROM (
        SELECT *,
               CASE WHEN safety = 1 THEN 'SAFETY' WHEN touchdown = 1 THEN 'TD'
                    WHEN field_goal_result = 'made' THEN 'FG' WHEN extra_point_result = 'good' THEN 'XP'
                    WHEN two_point_conv_result = 'success' THEN '2P' END AS scoring_type
        FROM pbp
    )
    WHERE scoring_type IS NOT NULL
), keyed(dataset, parts) AS (
    SELECT 'games', [game_id] FROM games
    UNION ALL SELECT 'pbp', [season::TEXT, game_id, play_id::TEXT] FROM pbp
    UNION ALL SELECT 'scoring_event', [season::TEXT, game_id, play_id::TEXT, scoring_type] FROM scored
    UNION ALL SELECT 'player_stats', [season::TEXT, season_type, week::TEXT, player_id] FROM player_stats
)
SELECT dataset, array_to_string([coalesce(part, '<NULL>') FOR part IN parts], '|') AS row_key, copies
FROM (SELECT dataset, parts, count(*) AS copies FROM keyed GROUP BY ALL) WHERE copies > 1
