-- Percent of the 20 latest run-log rows with status 'success', 1 dp, ties to even.
WITH h AS (SELECT status FROM etl_runs ORDER BY run_at DESC, run_id DESC LIMIT 20)
SELECT round_even(100.0::DOUBLE * count_if(status = 'success') / count(*), 1) AS success_rate
FROM h HAVING count(*) > 0
