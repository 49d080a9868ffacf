-- Metadata rows whose key cannot be split, with the reason.
SELECT file_name, row_pos, image_path,
       CASE WHEN image_path IS NULL THEN 'null_key' WHEN length(image_path) <= 4 THEN 'too_short' ELSE 'not_digits' END AS reason
FROM emb_metadata WHERE NOT coalesce(regexp_matches(image_path, '^[0-9]+$') AND length(image_path) > 4, false)
