-- Run logs, configuration files and documents with their secrets blanked.
WITH texts(origin, item_id, text) AS (
    SELECT 'params', run_id, params_json FROM ingest_runs
    UNION ALL SELECT 'error', run_id, error_message FROM ingest_runs
    UNION ALL SELECT 'file', local_path, try(decode(content)) FROM landed_files WHERE local_path LIKE 'config/%'
    UNION ALL SELECT 'document', doc_id::TEXT, text FROM documents
)
SELECT origin, item_id,
       regexp_replace(
           regexp_replace(
               text, '(?im)^(.*?(?:api[_-]?key|secret|token|password|pwd)[\s\v\x85\p{Z}]*=[\s\v\x85\p{Z}]*)(.+)$',
               '\1<REDACTED>', 'g'),
           '(?i)((?:api[_-]?key|secret|token|password)"?[\s\v\x85\p{Z}]*:[\s\v\x85\p{Z}]*")([^"]+)"',
           '\1<REDACTED>"', 'g') AS redacted,
       redacted IS DISTINCT FROM text AS changed
FROM texts
