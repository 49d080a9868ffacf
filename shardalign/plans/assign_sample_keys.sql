-- Every line numbered by line_no and cut into image shards of 100,000 samples.
WITH r AS (SELECT line_no, row_number() OVER (ORDER BY line_no) - 1 AS p FROM url_list)
SELECT line_no, printf('%05d%05d', p // 100000, p % 100000) AS key, p // 100000 AS img_shard, p % 100000 AS img_index,
       printf('%05d.tar', p // 100000) AS tar_name
FROM r
