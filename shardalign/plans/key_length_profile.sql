-- Keys per file by length and by whether they are all digits.
SELECT file_name, CAST(length(image_path) AS INTEGER) AS key_length, regexp_matches(image_path, '^[0-9]+$') AS all_digits,
       count(*) AS n_keys, count(DISTINCT image_path) AS n_distinct
FROM emb_metadata GROUP BY ALL
