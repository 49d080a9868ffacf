-- Input pairs the stopped reorder run did not finish, with the last stage it reached.
WITH f AS (
  SELECT CASE WHEN regexp_matches(path, '(^|/)img_emb/img_emb_[0-9]+\.npy$') THEN 'img_emb' ELSE 'metadata' END AS folder,
         CAST(regexp_extract(path, '_([0-9]+)\.(npy|parquet)$', 1) AS BIGINT) AS src_shard
  FROM emb_files
  WHERE regexp_matches(path, '(^|/)img_emb/img_emb_[0-9]+\.npy$') OR regexp_matches(path, '(^|/)metadata/metadata_[0-9]+\.parquet$')
), p AS (SELECT src_shard, 'img_emb_' || src_shard || '.npy' AS item FROM f GROUP BY src_shard HAVING count(DISTINCT folder) = 2),
e AS (SELECT DISTINCT * FROM stage_log WHERE run_id IN (SELECT run_id FROM runs WHERE job = 'reorder' AND ended_at IS NULL))
SELECT p.src_shard,
       (SELECT arg_max(stage, started_at) FROM e WHERE e.item = p.item) AS last_stage,
       (SELECT arg_max(seconds IS NULL, started_at) FROM e WHERE e.item = p.item) AS cut
FROM p
WHERE NOT EXISTS (SELECT 1 FROM e WHERE e.item = p.item AND e.stage = 'upload' AND e.seconds IS NOT NULL AND e.message IS NULL)
