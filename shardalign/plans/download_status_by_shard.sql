-- Final successes and failures per tar shard.
WITH latest AS (
  SELECT * FROM (SELECT DISTINCT * FROM image_samples)
  QUALIFY row_number() OVER (PARTITION BY key ORDER BY fetched_at DESC, status = 'success' DESC, tar_name DESC NULLS LAST, url DESC NULLS LAST, caption DESC NULLS LAST, status DESC, error_message DESC NULLS LAST, width DESC NULLS LAST, height DESC NULLS LAST, image DESC NULLS LAST) = 1
), n AS (SELECT key, count(*) AS n FROM (SELECT DISTINCT * FROM image_samples) GROUP BY key)
SELECT tar_name, count(*) AS n_keys, count(*) FILTER (WHERE status = 'success') AS n_success,
       count(*) FILTER (WHERE status = 'failed_to_download') AS n_failed_download,
       count(*) FILTER (WHERE status = 'failed_to_resize') AS n_failed_resize,
       count(*) FILTER (WHERE n.n > 1) AS n_retried,
       count(*) FILTER (WHERE status = 'success') / count(*) AS success_rate
FROM latest JOIN n USING (key) GROUP BY tar_name
