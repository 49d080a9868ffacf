-- Failed attempts per run in ten-minute windows of start time.
WITH e AS (SELECT DISTINCT run_id, item, attempt, started_at FROM stage_log WHERE message IS NOT NULL),
w AS (SELECT run_id, item, attempt, time_bucket(INTERVAL 10 MINUTE, started_at) AS window_start FROM e)
SELECT run_id, window_start, count(DISTINCT (item, attempt)) AS n_failed, list(DISTINCT item ORDER BY item) AS items
FROM w GROUP BY run_id, window_start
