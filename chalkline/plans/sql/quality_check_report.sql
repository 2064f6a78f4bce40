-- Pass rates of the game and play checklist per season.
WITH results(season, check_name, fails) AS (
    SELECT season, 'game_unique', count(*) OVER (PARTITION BY game_id) > 1 FROM games
    UNION ALL SELECT season, 'teams_differ', home_team = away_team FROM games
    UNION ALL SELECT season, 'gameday_plausible',
                     gameday < make_date(season, 8, 1) OR gameday >= make_date(season + 1, 3, 1) FROM games
    UNION ALL SELECT season, 'play_unique', count(*) OVER (PARTITION BY game_id, play_id) > 1 FROM pbp
    UNION ALL SELECT season, 'game_known', game_id NOT IN (SELECT game_id FROM games) FROM pbp
    UNION ALL SELECT season, 'clock_order', EXISTS (
                  SELECT 1 FROM pbp e
                  WHERE e.game_id = p.game_id AND e.qtr = p.qtr AND e.play_id < p.play_id
                    AND e.game_seconds_remaining < p.game_seconds_remaining)
              FROM pbp p WHERE qtr IS NOT NULL AND game_seconds_remaining IS NOT NULL
)
SELECT season, check_name, count(*) AS checked, count(*) FILTER (fails) AS failed, 1 - failed / checked AS pass_rate
FROM results WHERE fails IS NOT NULL GROUP BY season, check_name
