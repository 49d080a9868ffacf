-- Data files, bytes and completed pairs per hour of modification time.
WITH f AS (
  SELECT CASE WHEN regexp_matches(path, '(^|/)img_emb/img_emb_[0-9]+\.npy$') THEN 'img_emb' ELSE 'metadata' END AS folder,
         CAST(regexp_extract(path, '_([0-9]+)\.(npy|parquet)$', 1) AS BIGINT) AS src_shard, size_bytes, modified_at
  FROM emb_files
  WHERE regexp_matches(path, '(^|/)img_emb/img_emb_[0-9]+\.npy$') OR regexp_matches(path, '(^|/)metadata/metadata_[0-9]+\.parquet$')
), h AS (
  SELECT date_trunc('hour', modified_at) AS window_start, count(*) FILTER (WHERE folder = 'img_emb') AS n_npy,
         count(*) FILTER (WHERE folder = 'metadata') AS n_parquet, sum(size_bytes) AS bytes
  FROM f GROUP BY 1
), c AS (
  SELECT date_trunc('hour', max(first_at)) AS window_start, src_shard
  FROM (SELECT src_shard, folder, min(modified_at) AS first_at FROM f GROUP BY 1, 2)
  GROUP BY src_shard HAVING count(*) = 2
)
SELECT h.*, (SELECT count(*) FROM c WHERE c.window_start = h.window_start) AS n_complete_pairs FROM h
