-- Rows whose valid key occurs more than once, the kept copy and whether the vectors agree.
WITH m AS (SELECT file_name, row_pos, image_path, TRY_CAST(regexp_extract(file_name, '_([0-9]+)\.', 1) AS BIGINT) AS fnum FROM emb_metadata WHERE coalesce(regexp_matches(image_path, '^[0-9]+$') AND length(image_path) > 4, false)),
d AS (
  SELECT *, count(*) OVER (PARTITION BY image_path) AS n_occurrences,
         first_value(fnum) OVER w AS kf, first_value(row_pos) OVER w AS kr
  FROM m WINDOW w AS (PARTITION BY image_path ORDER BY fnum, row_pos)
),
v AS (SELECT TRY_CAST(regexp_extract(file_name, '_([0-9]+)\.', 1) AS BIGINT) AS fnum, row_pos, embedding FROM emb_vectors)
SELECT d.file_name, d.row_pos, d.image_path, d.n_occurrences, d.fnum = d.kf AND d.row_pos = d.kr AS kept,
       CASE WHEN a.embedding IS NULL OR b.embedding IS NULL THEN NULL
            WHEN d.fnum = d.kf AND d.row_pos = d.kr THEN true
            ELSE a.embedding = b.embedding
                 AND NOT list_bool_or(list_transform(a.embedding, lambda x: isnan(x)))
                 AND NOT list_bool_or(list_transform(b.embedding, lambda x: isnan(x))) END AS same_vector
FROM d
LEFT JOIN v a ON a.fnum = d.fnum AND a.row_pos = d.row_pos
LEFT JOIN v b ON b.fnum = d.kf AND b.row_pos = d.kr
WHERE d.n_occurrences > 1
