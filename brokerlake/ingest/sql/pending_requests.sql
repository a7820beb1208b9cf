-- uses: reached_pages
WITH requests AS (
    SELECT DISTINCT registrationnumber AS registration_number,
           unnest(['hdb_resale', 'hdb_rental', 'private_rental', 'private_sale']) AS feed
    FROM agents
    WHERE registrationnumber IS NOT NULL
), unfinished AS (
    SELECT registration_number, feed,
           (1 + count(*) FILTER (verdict = 'ok'))::INTEGER AS page_number,
           CASE WHEN bool_or(verdict <> 'ok') THEN 'failed' ELSE 'not_requested' END AS reason
    FROM requests
    LEFT JOIN reached_pages USING (registration_number, feed)
    GROUP BY registration_number, feed
    HAVING count(*) FILTER (verdict = 'ok' AND record_count < 100) = 0
)
SELECT *,
       json_object('sortAscFlag', false, 'sort', 'transactionDate',
                   'registrationNumber', registration_number,
                   'page', page_number, 'pageSize', 100)::VARCHAR AS payload
FROM unfinished
