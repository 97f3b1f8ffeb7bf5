-- The 20 latest run-log rows.
SELECT run_at, resource, records_extracted, records_loaded, status
FROM etl_runs ORDER BY run_at DESC, run_id DESC LIMIT 20
