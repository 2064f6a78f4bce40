WITH finals AS (
    SELECT * FROM games WHERE lower(status) = 'final' AND home_score IS NOT NULL AND away_score IS NOT NULL
), results AS (
    SELECT game_id, home_team AS team, season, week, home_score AS points_for, away_score AS points_against FROM finals
    UNION
    SELECT game_id, away_team, season, week, away_score, home_score FROM finals
), scores AS (
    SELECT team, season, week, count(game_id) AS played, count(*) - count(game_id) AS reported
    FROM (SELECT * FROM results UNION ALL BY NAME SELECT * FROM team_week_stats)
    WHERE regexp_matches(team, '\S') AND season IS NOT NULL AND week IS NOT NULL
    GROUP BY team, season, week, points_for, points_against
), weeks AS (
    SELECT team AS team_code, season, week, sum(played)::BIGINT AS games, sum(reported)::BIGINT AS feed_rows,
           sum(greatest(played - reported, 0))::BIGINT AS unmatched_games,
           sum(if(played = 0, reported, 0))::BIGINT AS unmatched_rows,
           sum(if(played > 0, greatest(reported - played, 0), 0))::BIGINT AS repeated_rows
    FROM scores GROUP BY ALL
)
SELECT *, CASE WHEN unmatched_games > 0 AND unmatched_rows > 0 THEN 'differs' WHEN unmatched_games > 0 THEN 'not_in_feed'
               WHEN unmatched_rows > 0 THEN 'not_in_schedule' ELSE 'repeated' END AS verdict
FROM weeks WHERE unmatched_games + unmatched_rows + repeated_rows > 0
