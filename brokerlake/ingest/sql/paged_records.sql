-- The records of every request whose paging ends without an unusable page.
-- uses: reached_pages, unnest_landed_pages
SELECT feed, id, transactiondate, town, district, generallocation, property, client, rentaltype,
       registrationnumber
FROM unnest_landed_pages
WHERE page_id IN (
    SELECT page_id
    FROM reached_pages
    QUALIFY bool_and(verdict IN ('ok', 'no_data')) OVER (PARTITION BY feed, registration_number)
)
