-- The samples the tars hold: image bytes and caption text (empty for a null caption).
WITH latest AS (
  SELECT * FROM (SELECT DISTINCT * FROM image_samples)
  QUALIFY row_number() OVER (PARTITION BY key ORDER BY fetched_at DESC, status = 'success' DESC, tar_name DESC NULLS LAST, url DESC NULLS LAST, caption DESC NULLS LAST, status DESC, error_message DESC NULLS LAST, width DESC NULLS LAST, height DESC NULLS LAST, image DESC NULLS LAST) = 1
)
SELECT tar_name, key, coalesce(image, ''::BLOB) AS image, coalesce(caption, '') AS caption
FROM latest WHERE status = 'success'
