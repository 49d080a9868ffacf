-- The reorder of the single pair img_emb_0.npy and metadata_0.parquet.
WITH p AS (SELECT 0 AS src_shard),
m AS (SELECT 0 AS src_shard, row_pos, image_path FROM emb_metadata WHERE file_name = 'metadata_0.parquet'),
v AS (SELECT 0 AS src_shard, row_pos, embedding FROM emb_vectors WHERE file_name = 'img_emb_0.npy'),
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
, top AS (SELECT img_shard, max(img_index) AS mx FROM kept GROUP BY img_shard),
slots AS (SELECT img_shard, unnest(generate_series(0, mx)) AS img_index FROM top)
SELECT s.img_shard, s.img_index, printf('img_emb_%06d.npy', s.img_shard) AS file_name,
       k.src_shard IS NULL AS is_filled, k.src_shard, k.src_row,
       coalesce(v.embedding, list_transform(range(64), lambda x: CAST(0 AS FLOAT))) AS embedding
FROM slots s
LEFT JOIN kept k ON k.img_shard = s.img_shard AND k.img_index = s.img_index
LEFT JOIN v ON v.src_shard = k.src_shard AND v.row_pos = k.src_row
