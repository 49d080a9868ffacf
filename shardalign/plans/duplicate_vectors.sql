-- Identical vectors stored under two or more distinct keys.
WITH m AS (SELECT TRY_CAST(regexp_extract(file_name, '_([0-9]+)\.', 1) AS BIGINT) AS fnum, row_pos, image_path FROM emb_metadata),
v AS (
  SELECT v.file_name, v.row_pos, TRY_CAST(regexp_extract(v.file_name, '_([0-9]+)\.', 1) AS BIGINT) AS fnum,
         list_transform(v.embedding, lambda x: CASE WHEN x = 0 THEN CAST(0 AS FLOAT) ELSE x END) AS vec, m.image_path
  FROM emb_vectors v
  LEFT JOIN m ON m.fnum = TRY_CAST(regexp_extract(v.file_name, '_([0-9]+)\.', 1) AS BIGINT) AND m.row_pos = v.row_pos
  WHERE NOT list_bool_or(list_transform(v.embedding, lambda x: isnan(x)))
    AND NOT (len(v.embedding) > 0 AND list_bool_and(list_transform(v.embedding, lambda x: x = 0)))
),
g AS (SELECT vec, count(*) AS n_in_group, arg_min(file_name, (fnum, row_pos)) AS first_file_name,
             arg_min(row_pos, (fnum, row_pos)) AS first_row_pos
      FROM v GROUP BY vec HAVING count(DISTINCT image_path) >= 2)
SELECT v.file_name, v.row_pos, v.image_path, g.n_in_group, g.first_file_name, g.first_row_pos FROM v JOIN g USING (vec)
