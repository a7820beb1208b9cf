-- What is left of each document without the lines that ten or more documents share.
WITH lines AS (
    SELECT doc_id, place, line,
           translate(
               regexp_replace(line, '^[ \t-\r]+|[ \t-\r]+$', '', 'g'),
               'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
           ) AS line_key
    FROM (
        SELECT doc_id, unnest(split) AS line, generate_subscripts(split, 1) AS place
        FROM (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS split FROM documents)
    )
),
judged AS (
    SELECT *, line_key <> '' AND count(DISTINCT doc_id) OVER (PARTITION BY line_key) >= 10 AS dropped
    FROM lines
)
SELECT doc_id,
       count(*) AS n_lines,
       count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), '')) AS kept_sha256
FROM judged
GROUP BY doc_id
