-- The fact, with each row's feed, area and load stamp.
-- uses: typed_deliveries
SELECT id AS transaction_id,
       transaction_date,
       CASE feed WHEN 'hdb_resale' THEN 'Resale' ELSE rentaltype END AS transaction_type,
       split_part(feed, '_', 1) AS hdb_or_private,
       split_part(feed, '_', 2) AS rental_or_resale,
       town AS property_town,
       property_district_number,
       generallocation AS property_general_location,
       CASE hdb_or_private WHEN 'hdb' THEN 'HDB' ELSE property END AS property_type,
       client,
       registrationnumber AS agent_registration_number,
       _accessed_at_utc AS last_updated_at_utc,
       feed,
       coalesce('T:' || town, 'D:' || property_district_number) AS area
FROM typed_deliveries
WHERE place = 1
