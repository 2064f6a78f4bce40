-- The latest statistic of every table.
SELECT table_fqn AS fqn, split_part(table_fqn, '.', 1) AS table_schema, split_part(table_fqn, '.', 2) AS table_name,
       captured_at AS started_at, row_count, delta_row_count, note
FROM ingest_table_stats
QUALIFY row_number() OVER (PARTITION BY table_fqn ORDER BY captured_at DESC, stat_id DESC) = 1
