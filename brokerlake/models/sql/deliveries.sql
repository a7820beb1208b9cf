-- The raw rows of the four feeds in one table.
SELECT feed, id, transactiondate, town, district, generallocation, property, client, rentaltype,
       registrationnumber, _accessed_at_utc
FROM (
    SELECT 'hdb_resale' AS feed, * FROM hdb_resale
    UNION ALL BY NAME SELECT 'hdb_rental' AS feed, * FROM hdb_rental
    UNION ALL BY NAME SELECT 'private_rental' AS feed, * FROM private_rental
    UNION ALL BY NAME SELECT 'private_sale' AS feed, * FROM private_sale
)
