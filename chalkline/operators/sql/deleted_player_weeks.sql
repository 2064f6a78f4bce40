-- The weekly rows whose key is gone from the later delivery.
WITH o AS (
    SELECT *, struct_pack(season, season_type, week, player_id) AS row_key FROM player_stats
), n AS (
    SELECT *, struct_pack(season, season_type, week, player_id) AS row_key FROM player_stats_reload
)
SELECT * EXCLUDE (row_key) FROM o ANTI JOIN n USING (row_key)
