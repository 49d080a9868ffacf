-- Metadata rows whose caption differs from the caption of the latest download attempt of the key.
WITH latest AS (
  SELECT * FROM (SELECT DISTINCT * FROM image_samples)
  QUALIFY row_number() OVER (PARTITION BY key ORDER BY fetched_at DESC, status = 'success' DESC, tar_name DESC NULLS LAST, url DESC NULLS LAST, caption DESC NULLS LAST, status DESC, error_message DESC NULLS LAST, width DESC NULLS LAST, height DESC NULLS LAST, image DESC NULLS LAST) = 1
)
SELECT m.file_name, m.row_pos, m.image_path, m.caption AS meta_caption, l.caption AS sample_caption
FROM emb_metadata m JOIN latest l ON l.key = m.image_path
WHERE m.caption IS DISTINCT FROM l.caption
