-- Final failure rate per image host.
WITH latest AS (
  SELECT * FROM (SELECT DISTINCT * FROM image_samples)
  QUALIFY row_number() OVER (PARTITION BY key ORDER BY fetched_at DESC, status = 'success' DESC, tar_name DESC NULLS LAST, url DESC NULLS LAST, caption DESC NULLS LAST, status DESC, error_message DESC NULLS LAST, width DESC NULLS LAST, height DESC NULLS LAST, image DESC NULLS LAST) = 1
),
h AS (
  SELECT lower(regexp_extract(substr(url, strpos(url, '://') + 3), '^([^/?#]*)', 1)) AS host, status
  FROM latest WHERE strpos(url, '://') > 0
)
SELECT host, count(*) AS n_keys, count(*) FILTER (WHERE status <> 'success') AS n_failed,
       count(*) FILTER (WHERE status <> 'success') / count(*) AS failure_rate
FROM h WHERE host <> '' GROUP BY host
