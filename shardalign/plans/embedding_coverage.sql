-- Per image shard: successfully downloaded keys against embedded keys.
WITH latest AS (
  SELECT * FROM (SELECT DISTINCT * FROM image_samples)
  QUALIFY row_number() OVER (PARTITION BY key ORDER BY fetched_at DESC, status = 'success' DESC, tar_name DESC NULLS LAST, url DESC NULLS LAST, caption DESC NULLS LAST, status DESC, error_message DESC NULLS LAST, width DESC NULLS LAST, height DESC NULLS LAST, image DESC NULLS LAST) = 1
), ok AS (SELECT DISTINCT key FROM latest WHERE status = 'success' AND regexp_matches(key, '^[0-9]{9}$')),
emb AS (
  SELECT DISTINCT m.image_path AS key FROM emb_metadata m
  JOIN emb_files f ON regexp_extract(f.path, '[^/]+$') = m.file_name
  WHERE regexp_matches(f.path, '(^|/)metadata/metadata_[0-9]+\.parquet$') AND regexp_matches(m.image_path, '^[0-9]{9}$')
), k AS (
  SELECT coalesce(ok.key, emb.key) AS key, ok.key IS NOT NULL AS s, emb.key IS NOT NULL AS e
  FROM ok FULL JOIN emb ON ok.key = emb.key
)
SELECT CAST(left(key, 5) AS BIGINT) AS img_shard,
       count(*) FILTER (WHERE s) AS n_success, count(*) FILTER (WHERE e) AS n_embedded,
       count(*) FILTER (WHERE s AND NOT e) AS n_missing, count(*) FILTER (WHERE e AND NOT s) AS n_unexpected
FROM k GROUP BY 1
