-- Deliveries with their date and district typed, and their place among those of the same id.
-- uses: deliveries
SELECT *,
       CASE WHEN regexp_matches(transactiondate, '^\d{4}-\d\d-\d\d') AND transactiondate >= '0001'
            THEN try_cast(left(transactiondate, 10) AS DATE) END AS transaction_date,
       CASE WHEN regexp_full_match(district, ' *\d{1,18} *')
            THEN try_cast(district AS BIGINT) END AS property_district_number,
       row_number() OVER (
           PARTITION BY feed, id
           ORDER BY _accessed_at_utc, transactiondate NULLS FIRST, town NULLS FIRST,
                    district NULLS FIRST, generallocation NULLS FIRST, property NULLS FIRST,
                    client NULLS FIRST, rentaltype NULLS FIRST, registrationnumber
       ) AS place
FROM deliveries
