-- Listed embedding files ranked by row count.
WITH f AS (
  SELECT regexp_extract(path, '[^/]+$') AS file_name,
         CAST(regexp_extract(path, '_([0-9]+)\.npy$', 1) AS BIGINT) AS src_shard
  FROM emb_files WHERE regexp_matches(path, '(^|/)img_emb/img_emb_[0-9]+\.npy$')
), c AS (
  SELECT f.src_shard, (SELECT count(*) FROM emb_vectors v WHERE v.file_name = f.file_name) AS n_rows FROM f
)
SELECT src_shard, n_rows,
       CASE WHEN sum(n_rows) OVER () > 0 THEN n_rows / sum(n_rows) OVER () END AS share,
       CAST(rank() OVER (ORDER BY n_rows DESC) AS INTEGER) AS rank
FROM c
