-- One current row per key: the latest attempt, and the number of distinct attempts.
WITH latest AS (
  SELECT * FROM (SELECT DISTINCT * FROM image_samples)
  QUALIFY row_number() OVER (PARTITION BY key ORDER BY fetched_at DESC, status = 'success' DESC, tar_name DESC NULLS LAST, url DESC NULLS LAST, caption DESC NULLS LAST, status DESC, error_message DESC NULLS LAST, width DESC NULLS LAST, height DESC NULLS LAST, image DESC NULLS LAST) = 1
)
SELECT l.*, (SELECT count(*) FROM (SELECT DISTINCT * FROM image_samples) s WHERE s.key = l.key) AS n_attempts
FROM latest l
