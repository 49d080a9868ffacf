-- Vectors with NaN or infinite elements, with their keys.
WITH m AS (SELECT TRY_CAST(regexp_extract(file_name, '_([0-9]+)\.', 1) AS BIGINT) AS fnum, row_pos, image_path FROM emb_metadata),
v AS (
  SELECT file_name, row_pos, TRY_CAST(regexp_extract(file_name, '_([0-9]+)\.', 1) AS BIGINT) AS fnum,
         CAST(len(list_filter(embedding, lambda x: isnan(x))) AS INTEGER) AS n_nan,
         CAST(len(list_filter(embedding, lambda x: isinf(x))) AS INTEGER) AS n_inf
  FROM emb_vectors
)
SELECT v.file_name, v.row_pos, v.n_nan, v.n_inf, m.image_path
FROM v LEFT JOIN m ON m.fnum = v.fnum AND m.row_pos = v.row_pos
WHERE v.n_nan + v.n_inf > 0
