-- The 25 newest runs.
SELECT row_number() OVER (ORDER BY started_at DESC, component, run_id)::INT AS rank,
       run_id, started_at, component, source, outcome, duration_ms, counts_json, error_class, error_message
FROM ingest_runs QUALIFY rank <= 25
