-- Data files of both inference output folders with their shard numbers.
SELECT path,
       CASE WHEN regexp_matches(path, '(^|/)img_emb/img_emb_[0-9]+\.npy$') THEN 'img_emb' ELSE 'metadata' END AS folder,
       regexp_extract(path, '[^/]+$') AS file_name,
       CAST(regexp_extract(path, '_([0-9]+)\.(npy|parquet)$', 1) AS BIGINT) AS src_shard,
       size_bytes
FROM emb_files
WHERE regexp_matches(path, '(^|/)img_emb/img_emb_[0-9]+\.npy$')
   OR regexp_matches(path, '(^|/)metadata/metadata_[0-9]+\.parquet$')
