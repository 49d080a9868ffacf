-- Attempts and outcome per reorder run and input pair.
WITH e AS (SELECT DISTINCT * FROM stage_log WHERE run_id IN (SELECT run_id FROM runs WHERE job = 'reorder'))
SELECT run_id, item, CAST(max(attempt) AS INTEGER) AS n_attempts,
       coalesce(bool_or(stage = 'upload' AND seconds IS NOT NULL AND message IS NULL), false) AS succeeded,
       NOT coalesce(bool_or(stage = 'upload' AND seconds IS NOT NULL AND message IS NULL), false) AND max(attempt) >= 3 AS gave_up,
       arg_max(message, (attempt, started_at)) FILTER (WHERE message IS NOT NULL) AS last_message
FROM e GROUP BY run_id, item
