-- uses: unnest_landed_pages
SELECT r.* EXCLUDE (registrationnumber, received_at), r.registrationnumber,
       strftime(coalesce(p.received_at, p.requested_at), '%Y-%m-%d %H:%M:%S') AS _accessed_at_utc
FROM unnest_landed_pages AS r
JOIN feed_pages AS p ON p.page_id = r.page_id
WHERE r.feed IN ('hdb_resale', 'hdb_rental', 'private_rental', 'private_sale')
