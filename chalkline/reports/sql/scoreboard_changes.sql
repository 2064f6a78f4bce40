-- Every rise of either side's total.
WITH board AS (
    SELECT game_id, play_id, max(total_home_score) AS home_score, max(total_away_score) AS away_score
    FROM pbp WHERE total_home_score IS NOT NULL AND total_away_score IS NOT NULL GROUP BY game_id, play_id
), steps AS (
    SELECT *, 'home' AS side,
           home_score - lag(home_score, 1, 0) OVER (PARTITION BY game_id ORDER BY play_id) AS points
    FROM board
    UNION ALL
    SELECT *, 'away', away_score - lag(away_score, 1, 0) OVER (PARTITION BY game_id ORDER BY play_id) FROM board
)
SELECT game_id, row_number() OVER (PARTITION BY game_id ORDER BY play_id, side)::INT AS scoring_seq,
       play_id, side, points, home_score AS score_home_after, away_score AS score_away_after
FROM steps WHERE points > 0
