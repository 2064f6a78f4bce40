-- Inserts, updates and deletes between the two deliveries of weekly statistics.
WITH o AS (
    SELECT *, struct_pack(season, season_type, week, player_id) AS row_key FROM player_stats
), n AS (
    SELECT *, struct_pack(season, season_type, week, player_id) AS row_key FROM player_stats_reload
)
SELECT 'reload' AS scenario, (SELECT count(*) FROM n) AS incoming_rows, (SELECT count(*) FROM o) AS existing_rows,
       (SELECT count(*) FROM n ANTI JOIN o USING (row_key)) AS inserted,
       (SELECT count(*) FROM n JOIN o ON n.row_key = o.row_key WHERE n IS DISTINCT FROM o) AS updated,
       (SELECT count(*) FROM o ANTI JOIN n USING (row_key)) AS deleted
UNION ALL
SELECT 'first_load', count(*), 0, count(*), 0, 0 FROM n
