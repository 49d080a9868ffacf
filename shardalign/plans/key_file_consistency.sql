-- Embedded nine-digit keys that no download attempt names, and whether their tar exists.
SELECT m.file_name, m.row_pos, m.image_path,
       EXISTS (SELECT 1 FROM image_samples s WHERE s.tar_name = left(m.image_path, 5) || '.tar') AS tar_exists
FROM emb_metadata m
WHERE regexp_matches(m.image_path, '^[0-9]{9}$')
  AND NOT EXISTS (SELECT 1 FROM image_samples s WHERE s.key = m.image_path)
