-- Each metadata row of a listed pair with the vector at the same position.
WITH f AS (
  SELECT regexp_extract(path, '[^/]+$') AS file_name,
         CASE WHEN regexp_matches(path, '(^|/)img_emb/img_emb_[0-9]+\.npy$') THEN 'img_emb' ELSE 'metadata' END AS folder,
         CAST(regexp_extract(path, '_([0-9]+)\.(npy|parquet)$', 1) AS BIGINT) AS src_shard
  FROM emb_files
  WHERE regexp_matches(path, '(^|/)img_emb/img_emb_[0-9]+\.npy$')
     OR regexp_matches(path, '(^|/)metadata/metadata_[0-9]+\.parquet$')
), p AS (SELECT src_shard FROM f GROUP BY src_shard HAVING count(DISTINCT folder) = 2),
m AS (SELECT f.src_shard, m.row_pos, m.image_path FROM emb_metadata m JOIN f ON f.folder = 'metadata' AND f.file_name = m.file_name WHERE f.src_shard IN (SELECT src_shard FROM p)),
v AS (SELECT f.src_shard, v.row_pos, v.embedding FROM emb_vectors v JOIN f ON f.folder = 'img_emb' AND f.file_name = v.file_name WHERE f.src_shard IN (SELECT src_shard FROM p))
SELECT m.src_shard, m.row_pos AS src_row, m.image_path, v.embedding
FROM m JOIN v ON v.src_shard = m.src_shard AND v.row_pos = m.row_pos
