-- Wall time, busy time, items, failed attempts and cut events per run.
WITH e AS (SELECT DISTINCT * FROM stage_log)
SELECT r.run_id, r.job, r.status, (epoch_us(r.ended_at) - epoch_us(r.started_at)) / 1e6 AS wall_seconds,
       coalesce((SELECT sum(seconds) FROM e WHERE e.run_id = r.run_id), 0.0) AS busy_seconds,
       (SELECT count(DISTINCT item) FROM e WHERE e.run_id = r.run_id) AS n_items,
       (SELECT count(*) FROM (SELECT DISTINCT item, attempt FROM e WHERE e.run_id = r.run_id AND message IS NOT NULL)) AS n_failed_attempts,
       (SELECT count(*) FROM e WHERE e.run_id = r.run_id AND seconds IS NULL) AS n_cut
FROM runs r
