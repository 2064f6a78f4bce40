-- Every outage, as the failed runs that are followed by the same success.
WITH followed AS (
    SELECT *, min(if(outcome = 'ok', struct_pack(started_at, run_id), NULL)) OVER (
                  PARTITION BY component, source ORDER BY started_at, run_id
                  ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS success
    FROM ingest_runs WHERE outcome IN ('ok', 'fail')
)
SELECT first(run_id ORDER BY started_at, run_id) AS first_run_id, component, source, min(started_at) AS failed_at,
       count(*) AS failed_runs, min(success.started_at) AS recovered_at,
       (epoch_us(recovered_at) - epoch_us(failed_at)) // 1000000 AS recovery_seconds
FROM followed WHERE outcome = 'fail' GROUP BY component, source, success
