-- Landed pages with their verdict and records. DuckDB's parser also takes trailing commas and
-- words such as NaN, so those are looked for outside the strings.
WITH parsed AS (
    SELECT *,
           CASE WHEN json_valid(body) AND NOT regexp_matches(
                    regexp_replace(body, '"([^"\\]|\\.)*"', '""', 'g'), ',\s*[\]}]|(?i:nan|inf)')
                THEN body END AS document
    FROM feed_pages
)
SELECT * EXCLUDE (document),
       CASE WHEN body IS NULL OR regexp_full_match(body, '[ \t\r\n]*') THEN 'no_body'
            WHEN json_type(document) IS DISTINCT FROM 'OBJECT' THEN 'bad_json'
            WHEN NOT list_contains(json_keys(document), 'data') THEN 'no_data'
            WHEN json_type(document, '$.data') = 'NULL' THEN 'null_data'
            WHEN json_type(document, '$.data') <> 'ARRAY'
                 OR NOT list_has_all(['OBJECT'], json_type(document, '$.data[*]')) THEN 'bad_data'
            ELSE 'ok' END AS verdict,
       CASE verdict WHEN 'ok' THEN json_extract(document, '$.data[*]') END AS records,
       CASE verdict WHEN 'no_data' THEN 0 ELSE len(records) END::INTEGER AS record_count,
       (epoch_us(received_at) - epoch_us(requested_at)) / 1000 AS latency_ms
FROM parsed
