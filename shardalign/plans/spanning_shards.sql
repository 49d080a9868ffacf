-- Image shards whose keys come from more than one listed metadata file.
WITH f AS (
  SELECT regexp_extract(path, '[^/]+$') AS file_name, CAST(regexp_extract(path, '_([0-9]+)\.parquet$', 1) AS BIGINT) AS src_shard
  FROM emb_files WHERE regexp_matches(path, '(^|/)metadata/metadata_[0-9]+\.parquet$')
), k AS (
  SELECT f.src_shard, CAST(left(m.image_path, length(m.image_path) - 4) AS BIGINT) AS img_shard
  FROM emb_metadata m JOIN f ON f.file_name = m.file_name
  WHERE coalesce(regexp_matches(m.image_path, '^[0-9]+$') AND length(m.image_path) > 4, false)
)
SELECT img_shard, count(DISTINCT src_shard) AS n_src, list(DISTINCT src_shard ORDER BY src_shard) AS src_shards, count(*) AS n_rows
FROM k GROUP BY img_shard HAVING count(DISTINCT src_shard) > 1
