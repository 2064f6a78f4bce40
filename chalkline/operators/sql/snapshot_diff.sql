-- The plays that the later delivery inserted, updated or deleted.
WITH both_sides AS (
    SELECT *, true AS is_new FROM pbp_reload WHERE season IS NOT NULL
    UNION ALL BY NAME
    SELECT *, false AS is_new FROM pbp WHERE season IN (SELECT season FROM pbp_reload)
), n AS (
    SELECT * EXCLUDE (is_new) FROM both_sides WHERE is_new
), o AS (
    SELECT * EXCLUDE (is_new) FROM both_sides WHERE NOT is_new
)
SELECT CASE WHEN o.game_id IS NULL THEN 'inserted' WHEN n.game_id IS NULL THEN 'deleted' ELSE 'updated' END
           AS change,
       coalesce(n.game_id, o.game_id) AS game_id, coalesce(n.play_id, o.play_id) AS play_id,
       o.play_desc AS old_desc, n.play_desc AS new_desc, o.epa AS old_epa, n.epa AS new_epa
FROM o FULL JOIN n ON o.game_id = n.game_id AND o.play_id = n.play_id
WHERE o IS DISTINCT FROM n
