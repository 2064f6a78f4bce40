-- Loads that left a table empty or smaller.
SELECT stat_id, table_fqn, captured_at, if(row_count = 0, 'empty', 'shrunk') AS warning,
       row_count, previous_row_count,
       (previous_row_count - row_count) / nullif(previous_row_count, 0) AS lost_share,
       component, source, outcome
FROM ingest_table_stats LEFT JOIN ingest_runs USING (run_id)
WHERE row_count = 0 OR row_count < previous_row_count
