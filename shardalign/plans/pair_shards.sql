-- Embedding and metadata files matched by shard number.
WITH f AS (
  SELECT regexp_extract(path, '[^/]+$') AS file_name,
         CASE WHEN regexp_matches(path, '(^|/)img_emb/img_emb_[0-9]+\.npy$') THEN 'img_emb' ELSE 'metadata' END AS folder,
         CAST(regexp_extract(path, '_([0-9]+)\.(npy|parquet)$', 1) AS BIGINT) AS src_shard
  FROM emb_files
  WHERE regexp_matches(path, '(^|/)img_emb/img_emb_[0-9]+\.npy$')
     OR regexp_matches(path, '(^|/)metadata/metadata_[0-9]+\.parquet$')
)
SELECT src_shard,
       min(file_name) FILTER (WHERE folder = 'img_emb') AS embedding_file,
       min(file_name) FILTER (WHERE folder = 'metadata') AS metadata_file,
       CASE WHEN count(*) FILTER (WHERE folder = 'img_emb') = 0 OR count(*) FILTER (WHERE folder = 'metadata') = 0 THEN 'unpaired'
            WHEN count(*) FILTER (WHERE folder = 'img_emb') > 1 OR count(*) FILTER (WHERE folder = 'metadata') > 1 THEN 'repeated'
            ELSE 'paired' END AS status
FROM f GROUP BY src_shard
