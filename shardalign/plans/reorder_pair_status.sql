-- Whether the reorder accepts each listed pair, with the first failing check.
WITH f AS (
  SELECT regexp_extract(path, '[^/]+$') AS file_name,
         CASE WHEN regexp_matches(path, '(^|/)img_emb/img_emb_[0-9]+\.npy$') THEN 'img_emb' ELSE 'metadata' END AS folder,
         CAST(regexp_extract(path, '_([0-9]+)\.(npy|parquet)$', 1) AS BIGINT) AS src_shard
  FROM emb_files
  WHERE regexp_matches(path, '(^|/)img_emb/img_emb_[0-9]+\.npy$')
     OR regexp_matches(path, '(^|/)metadata/metadata_[0-9]+\.parquet$')
), p AS (SELECT src_shard FROM f GROUP BY src_shard HAVING count(DISTINCT folder) = 2),
m AS (SELECT f.src_shard, m.row_pos, m.image_path FROM emb_metadata m JOIN f ON f.folder = 'metadata' AND f.file_name = m.file_name),
v AS (SELECT f.src_shard, v.row_pos, len(v.embedding) AS n FROM emb_vectors v JOIN f ON f.folder = 'img_emb' AND f.file_name = v.file_name),
s AS (
  SELECT p.src_shard,
         (SELECT count(*) FROM m WHERE m.src_shard = p.src_shard) AS n_metadata,
         (SELECT count(*) FROM v WHERE v.src_shard = p.src_shard) AS n_vectors,
         (SELECT count(*) FROM m WHERE m.src_shard = p.src_shard
             AND NOT EXISTS (SELECT 1 FROM v WHERE v.src_shard = m.src_shard AND v.row_pos = m.row_pos)) AS n_missing,
         (SELECT count(*) FROM m WHERE m.src_shard = p.src_shard
             AND NOT coalesce(regexp_matches(m.image_path, '^[0-9]+$') AND length(m.image_path) > 4, false)) AS n_bad_key,
         (SELECT count(*) FROM v WHERE v.src_shard = p.src_shard AND v.n <> 64) AS n_bad_shape
  FROM p
)
SELECT src_shard, n_metadata, n_vectors, reason IS NULL AS success, reason
FROM (
  SELECT *, CASE WHEN n_metadata <> n_vectors THEN 'count_mismatch'
                 WHEN n_missing > 0 THEN 'missing_vector'
                 WHEN n_bad_key > 0 THEN 'bad_key'
                 WHEN n_bad_shape > 0 THEN 'bad_shape' END AS reason
  FROM s
)
