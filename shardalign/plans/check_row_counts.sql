-- Rows of each side for every listed pair.
WITH f AS (
  SELECT regexp_extract(path, '[^/]+$') AS file_name,
         CASE WHEN regexp_matches(path, '(^|/)img_emb/img_emb_[0-9]+\.npy$') THEN 'img_emb' ELSE 'metadata' END AS folder,
         CAST(regexp_extract(path, '_([0-9]+)\.(npy|parquet)$', 1) AS BIGINT) AS src_shard
  FROM emb_files
  WHERE regexp_matches(path, '(^|/)img_emb/img_emb_[0-9]+\.npy$')
     OR regexp_matches(path, '(^|/)metadata/metadata_[0-9]+\.parquet$')
), p AS (SELECT src_shard FROM f GROUP BY src_shard HAVING count(DISTINCT folder) = 2),
nm AS (SELECT f.src_shard, count(*) AS n FROM emb_metadata m JOIN f ON f.folder = 'metadata' AND f.file_name = m.file_name GROUP BY 1),
nv AS (SELECT f.src_shard, count(*) AS n FROM emb_vectors v JOIN f ON f.folder = 'img_emb' AND f.file_name = v.file_name GROUP BY 1)
SELECT p.src_shard, coalesce(nm.n, 0) AS n_metadata, coalesce(nv.n, 0) AS n_vectors,
       coalesce(nm.n, 0) = coalesce(nv.n, 0) AS success
FROM p LEFT JOIN nm USING (src_shard) LEFT JOIN nv USING (src_shard)
