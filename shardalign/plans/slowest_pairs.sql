-- The five input pairs with the most seconds in each reorder run.
WITH e AS (SELECT DISTINCT * FROM stage_log WHERE run_id IN (SELECT run_id FROM runs WHERE job = 'reorder')),
t AS (SELECT run_id, item, sum(seconds) AS total_seconds, max(attempt) AS n_attempts FROM e
      WHERE item IS NOT NULL AND seconds IS NOT NULL GROUP BY run_id, item),
r AS (SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY total_seconds DESC, item ASC) AS rank FROM t)
SELECT run_id, CAST(rank AS INTEGER) AS rank, item, total_seconds, CAST(n_attempts AS INTEGER) AS n_attempts FROM r WHERE rank <= 5
