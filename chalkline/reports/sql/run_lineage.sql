-- Every run with its files and table statistics.
WITH fetched AS (
    SELECT run_id,
           list(struct_pack(dataset, local_path, size_bytes := octet_length(content), sha256 := sha256(content))
                ORDER BY dataset, local_path) AS entries
    FROM landed_files WHERE NOT ends_with(local_path, '.tmp') GROUP BY run_id
), loaded AS (
    SELECT run_id,
           list(struct_pack(table_fqn, row_count, previous_row_count, delta_row_count, note)
                ORDER BY table_fqn, stat_id) AS entries
    FROM ingest_table_stats GROUP BY run_id
)
SELECT run_id, started_at, component, source, outcome,
       coalesce(fetched.entries, []) AS files, coalesce(loaded.entries, []) AS table_stats
FROM ingest_runs LEFT JOIN fetched USING (run_id) LEFT JOIN loaded USING (run_id)
