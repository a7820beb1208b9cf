-- uses: checked_pages
WITH flat AS (
    SELECT page_id, feed, requested_at,
           unnest(records) AS record, generate_subscripts(records, 1) AS place
    FROM checked_pages
), members AS (
    SELECT page_id, place, feed, requested_at,
           unnest(json_keys(record)) AS json_key, unnest(json_type(record, '$.*')) AS kind
    FROM flat
)
SELECT feed, json_key,
       CASE WHEN kind = 'VARCHAR' THEN 'string'
            WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(kind) END AS json_type,
       count(DISTINCT (page_id, place)) AS records,
       min(requested_at) AS first_seen,
       max(requested_at) AS last_seen,
       json_key IN ('id', 'transactionDate', 'town', 'district', 'generalLocation', 'property',
                    'client', 'rentalType', 'registrationNumber') AS is_known
FROM members
GROUP BY ALL
