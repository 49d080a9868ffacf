-- Every metadata key split after its first 5 characters.
SELECT file_name, row_pos, image_path,
       CASE WHEN ok THEN CAST(left(image_path, 5) AS BIGINT) END AS img_shard,
       CASE WHEN ok THEN CAST(substr(image_path, 6) AS BIGINT) END AS img_index
FROM (SELECT *, coalesce(regexp_matches(image_path, '^[0-9]+$') AND length(image_path) > 5, false) AS ok FROM emb_metadata)
