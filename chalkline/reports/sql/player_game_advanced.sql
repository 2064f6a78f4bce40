-- Expected points and win probability credited to each player per game.
WITH settled AS (
    SELECT * FROM (SELECT DISTINCT * FROM pbp) QUALIFY count(*) OVER (PARTITION BY game_id, play_id) = 1
), credited AS (
    SELECT game_id, epa, wpa, 'pass' AS role, passer_player_id AS player_id FROM settled
    UNION ALL SELECT game_id, epa, wpa, 'rush', rusher_player_id FROM settled
    UNION ALL SELECT game_id, epa, wpa, 'receive', receiver_player_id FROM settled
)
SELECT game_id, player_id, count(*) AS credits,
       coalesce(sum(epa) FILTER (role = 'pass'), 0) AS epa_pass,
       coalesce(sum(epa) FILTER (role = 'rush'), 0) AS epa_rush,
       coalesce(sum(epa) FILTER (role = 'receive'), 0) AS epa_receive,
       coalesce(sum(epa), 0) AS epa_total, coalesce(sum(wpa), 0) AS wpa_total,
       count(*) FILTER (epa > 0) / nullif(count(epa), 0) AS success_rate
FROM credited WHERE player_id IS NOT NULL GROUP BY game_id, player_id
