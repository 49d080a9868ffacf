-- Pairs that pass the reorder checks, and the failed shard numbers ascending.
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
bad AS (
  SELECT p.src_shard FROM p
  WHERE (SELECT count(*) FROM m WHERE m.src_shard = p.src_shard) <> (SELECT count(*) FROM v WHERE v.src_shard = p.src_shard)
     OR EXISTS (SELECT 1 FROM m WHERE m.src_shard = p.src_shard
                AND NOT EXISTS (SELECT 1 FROM v WHERE v.src_shard = m.src_shard AND v.row_pos = m.row_pos))
     OR EXISTS (SELECT 1 FROM m WHERE m.src_shard = p.src_shard
                AND NOT coalesce(regexp_matches(m.image_path, '^[0-9]+$') AND length(m.image_path) > 4, false))
     OR EXISTS (SELECT 1 FROM v WHERE v.src_shard = p.src_shard AND v.n <> 64)
)
SELECT (SELECT count(*) FROM p) - (SELECT count(*) FROM bad) AS n_succeeded,
       (SELECT count(*) FROM bad) AS n_failed,
       coalesce((SELECT list(src_shard ORDER BY src_shard) FROM bad), []) AS failed_shards
