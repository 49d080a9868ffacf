-- Successful keys whose image bytes equal another key's.
WITH latest AS (
  SELECT * FROM (SELECT DISTINCT * FROM image_samples)
  QUALIFY row_number() OVER (PARTITION BY key ORDER BY fetched_at DESC, status = 'success' DESC, tar_name DESC NULLS LAST, url DESC NULLS LAST, caption DESC NULLS LAST, status DESC, error_message DESC NULLS LAST, width DESC NULLS LAST, height DESC NULLS LAST, image DESC NULLS LAST) = 1
),
ok AS (SELECT key, tar_name, image FROM latest WHERE status = 'success' AND image IS NOT NULL),
g AS (SELECT image, count(*) AS n_same, min(key) AS first_key FROM ok GROUP BY image HAVING count(*) > 1)
SELECT ok.key, ok.tar_name, g.n_same, g.first_key FROM ok JOIN g USING (image)
