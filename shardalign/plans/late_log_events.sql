-- How late timing events reach the log, per run.
WITH e AS (SELECT DISTINCT * FROM stage_log),
d AS (SELECT run_id, (epoch_us(logged_at) - epoch_us(started_at)) / 1e6 - coalesce(seconds, 0) AS delay FROM e)
SELECT run_id, count(*) AS n_events, count(*) FILTER (WHERE delay > 3600) AS n_late, max(delay) AS max_delay_seconds,
       count(*) FILTER (WHERE delay > 3600) / count(*) AS share_late
FROM d GROUP BY run_id
