-- Real all-zero vectors, with their keys.
WITH m AS (SELECT TRY_CAST(regexp_extract(file_name, '_([0-9]+)\.', 1) AS BIGINT) AS fnum, row_pos, image_path FROM emb_metadata)
SELECT v.file_name, v.row_pos, CAST(len(v.embedding) AS INTEGER) AS dim, m.image_path
FROM emb_vectors v
LEFT JOIN m ON m.fnum = TRY_CAST(regexp_extract(v.file_name, '_([0-9]+)\.', 1) AS BIGINT) AND m.row_pos = v.row_pos
WHERE len(v.embedding) > 0 AND list_bool_and(list_transform(v.embedding, lambda x: x = 0))
