-- uses: deliveries
SELECT feed, id, registrationnumber, transactiondate, town, district, generallocation, property,
       client, rentaltype,
       min(_accessed_at_utc) OVER record AS first_stamp,
       _accessed_at_utc AS last_stamp
FROM deliveries
WHERE id IS NOT NULL
WINDOW record AS (PARTITION BY feed, id, registrationnumber)
QUALIFY 1 = row_number() OVER (
    record ORDER BY _accessed_at_utc DESC, transactiondate NULLS FIRST, town NULLS FIRST,
                    district NULLS FIRST, generallocation NULLS FIRST, property NULLS FIRST,
                    client NULLS FIRST, rentaltype NULLS FIRST
)
