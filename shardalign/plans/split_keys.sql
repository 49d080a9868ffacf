-- Every metadata key split into image shard (all but the last 4 characters) and index.
SELECT file_name, TRY_CAST(regexp_extract(file_name, '_([0-9]+)\.', 1) AS BIGINT) AS src_shard, row_pos AS src_row, image_path,
       CASE WHEN ok THEN CAST(left(image_path, length(image_path) - 4) AS BIGINT) END AS img_shard,
       CASE WHEN ok THEN CAST(right(image_path, 4) AS BIGINT) END AS img_index
FROM (SELECT *, coalesce(regexp_matches(image_path, '^[0-9]+$') AND length(image_path) > 4, false) AS ok FROM emb_metadata)
