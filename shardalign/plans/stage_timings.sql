-- Total, mean and wall-time share of every stage of every run.
WITH e AS (SELECT DISTINCT * FROM stage_log)
SELECT e.run_id, e.stage, count(*) AS n, sum(e.seconds) AS total_seconds, sum(e.seconds) / count(*) AS mean_seconds,
       sum(e.seconds) / any_value((epoch_us(r.ended_at) - epoch_us(r.started_at)) / 1e6) AS fraction
FROM e LEFT JOIN runs r ON r.run_id = e.run_id
WHERE e.seconds IS NOT NULL GROUP BY e.run_id, e.stage
