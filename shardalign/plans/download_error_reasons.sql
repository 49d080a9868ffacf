-- Final failures by normalised error text.
WITH latest AS (
  SELECT * FROM (SELECT DISTINCT * FROM image_samples)
  QUALIFY row_number() OVER (PARTITION BY key ORDER BY fetched_at DESC, status = 'success' DESC, tar_name DESC NULLS LAST, url DESC NULLS LAST, caption DESC NULLS LAST, status DESC, error_message DESC NULLS LAST, width DESC NULLS LAST, height DESC NULLS LAST, image DESC NULLS LAST) = 1
)
SELECT lower(regexp_replace(regexp_replace(error_message, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) AS reason,
       count(*) AS n_keys, count(DISTINCT tar_name) AS n_tars
FROM latest WHERE status <> 'success' GROUP BY 1
