-- One row per distinct valid URL with its first line, that line's caption and counts.
WITH t AS (SELECT line_no, regexp_replace(url, '^\s+|\s+$', '', 'g') AS u, caption FROM url_list),
v AS (SELECT line_no, u AS url, caption FROM t WHERE regexp_matches(u, '^(?i:https?)://[^/?#\s]+([/?#]\S*)?$')),
g AS (SELECT url, min(line_no) AS first_line, count(*) AS n_lines, count(DISTINCT caption) AS n_captions FROM v GROUP BY url)
SELECT g.url, g.first_line, v.caption, g.n_lines, g.n_captions FROM g JOIN v ON v.line_no = g.first_line
