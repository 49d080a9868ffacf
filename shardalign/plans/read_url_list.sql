-- Valid lines of the URL list, URL trimmed of outer white space.
WITH t AS (SELECT line_no, regexp_replace(url, '^\s+|\s+$', '', 'g') AS u, caption FROM url_list)
SELECT line_no, u AS url, caption FROM t WHERE regexp_matches(u, '^(?i:https?)://[^/?#\s]+([/?#]\S*)?$')
