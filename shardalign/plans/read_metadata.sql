-- Metadata rows of listed metadata files with shard number and position.
WITH f AS (
  SELECT regexp_extract(path, '[^/]+$') AS file_name,
         CASE WHEN regexp_matches(path, '(^|/)img_emb/img_emb_[0-9]+\.npy$') THEN 'img_emb' ELSE 'metadata' END AS folder,
         CAST(regexp_extract(path, '_([0-9]+)\.(npy|parquet)$', 1) AS BIGINT) AS src_shard
  FROM emb_files
  WHERE regexp_matches(path, '(^|/)img_emb/img_emb_[0-9]+\.npy$')
     OR regexp_matches(path, '(^|/)metadata/metadata_[0-9]+\.parquet$')
), p AS (SELECT src_shard FROM f GROUP BY src_shard HAVING count(DISTINCT folder) = 2)
SELECT f.src_shard, m.row_pos AS src_row, m.image_path, m.caption, m.url
FROM emb_metadata m JOIN f ON f.folder = 'metadata' AND f.file_name = m.file_name
WHERE f.src_shard IN (SELECT src_shard FROM p)
