-- Downloaded image shards that get no reordered file, with their successful keys.
WITH f AS (
  SELECT regexp_extract(path, '[^/]+$') AS file_name,
         CASE WHEN regexp_matches(path, '(^|/)img_emb/img_emb_[0-9]+\.npy$') THEN 'img_emb' ELSE 'metadata' END AS folder,
         CAST(regexp_extract(path, '_([0-9]+)\.(npy|parquet)$', 1) AS BIGINT) AS src_shard
  FROM emb_files
  WHERE regexp_matches(path, '(^|/)img_emb/img_emb_[0-9]+\.npy$')
     OR regexp_matches(path, '(^|/)metadata/metadata_[0-9]+\.parquet$')
), p AS (SELECT src_shard FROM f GROUP BY src_shard HAVING count(DISTINCT folder) = 2),
m AS (SELECT f.src_shard, m.row_pos, m.image_path FROM emb_metadata m JOIN f ON f.folder = 'metadata' AND f.file_name = m.file_name
      WHERE f.src_shard IN (SELECT src_shard FROM p)),
v AS (SELECT f.src_shard, v.row_pos, v.embedding FROM emb_vectors v JOIN f ON f.folder = 'img_emb' AND f.file_name = v.file_name
      WHERE f.src_shard IN (SELECT src_shard FROM p)),
bad AS (
  SELECT p.src_shard FROM p
  WHERE (SELECT count(*) FROM m WHERE m.src_shard = p.src_shard) <> (SELECT count(*) FROM v WHERE v.src_shard = p.src_shard)
     OR EXISTS (SELECT 1 FROM m WHERE m.src_shard = p.src_shard
                AND NOT EXISTS (SELECT 1 FROM v WHERE v.src_shard = m.src_shard AND v.row_pos = m.row_pos))
     OR EXISTS (SELECT 1 FROM m WHERE m.src_shard = p.src_shard
                AND NOT coalesce(regexp_matches(m.image_path, '^[0-9]+$') AND length(m.image_path) > 4, false))
     OR EXISTS (SELECT 1 FROM v WHERE v.src_shard = p.src_shard AND len(v.embedding) <> 64)
),
placed AS (
  SELECT m.src_shard, m.row_pos AS src_row, m.image_path,
         CAST(left(m.image_path, length(m.image_path) - 4) AS BIGINT) AS img_shard,
         CAST(right(m.image_path, 4) AS BIGINT) AS img_index
  FROM m WHERE m.src_shard NOT IN (SELECT src_shard FROM bad)
),
kept AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY img_shard, img_index ORDER BY src_shard, src_row) AS rn FROM placed)
  WHERE rn = 1
)
, latest AS (
  SELECT * FROM (SELECT DISTINCT * FROM image_samples)
  QUALIFY row_number() OVER (PARTITION BY key ORDER BY fetched_at DESC, status = 'success' DESC, tar_name DESC NULLS LAST, url DESC NULLS LAST, caption DESC NULLS LAST, status DESC, error_message DESC NULLS LAST, width DESC NULLS LAST, height DESC NULLS LAST, image DESC NULLS LAST) = 1
),
tars AS (SELECT DISTINCT tar_name, TRY_CAST(left(tar_name, 5) AS BIGINT) AS img_shard FROM image_samples)
SELECT t.img_shard, t.tar_name,
       (SELECT count(DISTINCT s.key) FROM image_samples s JOIN latest l ON l.key = s.key
        WHERE s.tar_name = t.tar_name AND l.status = 'success') AS n_success
FROM tars t
WHERE t.img_shard NOT IN (SELECT img_shard FROM placed)
