-- Per embedding file: rows, shortest and longest vector and rows not of dimension 64.
SELECT file_name, count(*) AS n_rows, CAST(min(len(embedding)) AS INTEGER) AS min_len, CAST(max(len(embedding)) AS INTEGER) AS max_len,
       count(*) FILTER (WHERE len(embedding) <> 64) AS n_wrong, count(*) FILTER (WHERE len(embedding) <> 64) = 0 AS ok
FROM emb_vectors GROUP BY file_name
