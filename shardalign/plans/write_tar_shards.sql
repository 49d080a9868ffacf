-- One row per tar of the current successful samples: samples, smallest and largest key.
WITH latest AS (
  SELECT * FROM (SELECT DISTINCT * FROM image_samples)
  QUALIFY row_number() OVER (PARTITION BY key ORDER BY fetched_at DESC, status = 'success' DESC, tar_name DESC NULLS LAST, url DESC NULLS LAST, caption DESC NULLS LAST, status DESC, error_message DESC NULLS LAST, width DESC NULLS LAST, height DESC NULLS LAST, image DESC NULLS LAST) = 1
)
SELECT tar_name, count(*) AS n_samples, min(key) AS first_key, max(key) AS last_key
FROM latest WHERE status = 'success' GROUP BY tar_name
