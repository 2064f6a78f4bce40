-- Reliability of each job and source as of the start of 2025.
SELECT component, source, count(*) AS runs,
       avg(if(outcome = 'ok', 1, 0)) AS success_rate, avg(if(outcome = 'partial', 1, 0)) AS partial_rate,
       avg(retry_count) AS retry_pressure,
       max(ended_at) FILTER (outcome = 'ok') AS latest_success_at,
       (epoch_us(TIMESTAMP '2025-01-01') - epoch_us(latest_success_at)) // 1000000 AS freshness_seconds
FROM ingest_runs GROUP BY component, source
