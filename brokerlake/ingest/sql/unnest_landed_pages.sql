-- uses: checked_pages
WITH flat AS (
    SELECT page_id, feed, registration_number, received_at,
           unnest(records) AS record,
           generate_subscripts(records, 1)::INTEGER AS page_position,
           feed IN ('hdb_resale', 'hdb_rental') AS is_hdb,
           feed IN ('private_rental', 'private_sale') AS is_private,
           is_hdb OR is_private AS is_known
    FROM checked_pages
)
SELECT page_id, page_position, feed, registration_number AS registrationnumber, received_at,
       CASE WHEN is_known THEN record ->> 'id' END AS id,
       CASE WHEN is_known THEN record ->> 'transactionDate' END AS transactiondate,
       CASE WHEN is_hdb THEN record ->> 'town' END AS town,
       CASE WHEN is_private THEN record ->> 'district' END AS district,
       CASE WHEN is_private THEN record ->> 'generalLocation' END AS generallocation,
       CASE WHEN is_private THEN record ->> 'property' END AS property,
       CASE WHEN is_known THEN record ->> 'client' END AS client,
       CASE WHEN is_private OR feed = 'hdb_rental' THEN record ->> 'rentalType' END AS rentaltype
FROM flat
