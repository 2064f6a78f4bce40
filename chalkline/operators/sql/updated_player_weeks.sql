-- The keys whose distinct rows differ between the deliveries, and the columns whose values do.
WITH o AS (
    SELECT struct_pack(season, season_type, week, player_id) AS row_key, count(*) AS existing_rows,
           list_sort(list(DISTINCT to_json(s)::VARCHAR)) AS stored
    FROM player_stats s GROUP BY ALL
), n AS (
    SELECT struct_pack(season, season_type, week, player_id) AS row_key, count(*) AS incoming_rows,
           list_sort(list(DISTINCT to_json(s)::VARCHAR)) AS delivered
    FROM player_stats_reload s GROUP BY ALL
)
SELECT unnest(row_key), existing_rows, incoming_rows,
       [name FOR name IN json_keys(delivered[1])
        IF list_sort([json_extract_string(content, name) FOR content IN stored])
           IS DISTINCT FROM list_sort([json_extract_string(content, name) FOR content IN delivered])
           AND list_unique([json_extract(content, name)::VARCHAR FOR content IN stored || delivered]) > 1
       ] AS changed_columns
FROM n JOIN o USING (row_key)
WHERE stored <> delivered
