-- Rows, keys and index range per image shard and input file.
SELECT CAST(left(image_path, length(image_path) - 4) AS BIGINT) AS img_shard, TRY_CAST(regexp_extract(file_name, '_([0-9]+)\.', 1) AS BIGINT) AS src_shard,
       count(*) AS n_rows, count(DISTINCT image_path) AS n_keys,
       min(CAST(right(image_path, 4) AS BIGINT)) AS min_index, max(CAST(right(image_path, 4) AS BIGINT)) AS max_index
FROM emb_metadata WHERE coalesce(regexp_matches(image_path, '^[0-9]+$') AND length(image_path) > 4, false) GROUP BY 1, 2
