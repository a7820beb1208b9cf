-- uses: typed_deliveries, current_records
SELECT *
FROM (
    SELECT feed, id,
           unnest(['transactiondate', 'town', 'district', 'generallocation', 'property', 'client',
                   'rentaltype']) AS column_name,
           unnest([k.transactiondate, k.town, k.district, k.generallocation, k.property, k.client,
                   k.rentaltype]) AS kept_value,
           unnest([l.transactiondate, l.town, l.district, l.generallocation, l.property, l.client,
                   l.rentaltype]) AS latest_value,
           l.last_stamp AS latest_stamp
    FROM typed_deliveries AS k
    JOIN current_records AS l USING (feed, id, registrationnumber)
    WHERE k.place = 1 AND l.last_stamp > k._accessed_at_utc
)
WHERE kept_value IS DISTINCT FROM latest_value
