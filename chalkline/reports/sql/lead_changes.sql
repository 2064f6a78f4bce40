-- Every play on which the lead passed to the other side.
WITH board AS (
    SELECT game_id, play_id, max(total_home_score) AS home_score, max(total_away_score) AS away_score
    FROM pbp WHERE total_home_score IS NOT NULL AND total_away_score IS NOT NULL GROUP BY game_id, play_id
), led AS (
    SELECT *, if(home_score > away_score, 'home', 'away') AS leader FROM board WHERE home_score <> away_score
), new_leads AS (
    SELECT * FROM led QUALIFY leader IS DISTINCT FROM lag(leader) OVER (PARTITION BY game_id ORDER BY play_id)
)
SELECT game_id, (row_number() OVER game - 1)::INT AS change_no, play_id, leader, home_score, away_score,
       lag(play_id) OVER game AS previous_lead_play_id
FROM new_leads WINDOW game AS (PARTITION BY game_id ORDER BY play_id) QUALIFY change_no > 0
