-- Vector rows of listed embedding files with shard number, position and length.
WITH f AS (
  SELECT regexp_extract(path, '[^/]+$') AS file_name,
         CASE WHEN regexp_matches(path, '(^|/)img_emb/img_emb_[0-9]+\.npy$') THEN 'img_emb' ELSE 'metadata' END AS folder,
         CAST(regexp_extract(path, '_([0-9]+)\.(npy|parquet)$', 1) AS BIGINT) AS src_shard
  FROM emb_files
  WHERE regexp_matches(path, '(^|/)img_emb/img_emb_[0-9]+\.npy$')
     OR regexp_matches(path, '(^|/)metadata/metadata_[0-9]+\.parquet$')
), p AS (SELECT src_shard FROM f GROUP BY src_shard HAVING count(DISTINCT folder) = 2)
SELECT f.src_shard, v.row_pos AS src_row, CAST(len(v.embedding) AS INTEGER) AS dim, v.embedding
FROM emb_vectors v JOIN f ON f.folder = 'img_emb' AND f.file_name = v.file_name
WHERE f.src_shard IN (SELECT src_shard FROM p)
