-- Busy time per worker and run as a share of the run's wall time.
WITH e AS (SELECT DISTINCT * FROM stage_log)
SELECT e.run_id, e.worker, count(*) AS n_stages, coalesce(sum(e.seconds), 0.0) AS busy_seconds,
       coalesce(sum(e.seconds), 0.0) / any_value((epoch_us(r.ended_at) - epoch_us(r.started_at)) / 1e6) AS utilization
FROM e LEFT JOIN runs r ON r.run_id = e.run_id
WHERE e.worker IS NOT NULL GROUP BY e.run_id, e.worker
