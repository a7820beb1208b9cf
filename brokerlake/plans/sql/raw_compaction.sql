-- uses: deliveries
SELECT * EXCLUDE (_accessed_at_utc),
       min(_accessed_at_utc) AS _accessed_at_utc,
       max(_accessed_at_utc) AS last_stamp,
       count(*) AS deliveries
FROM deliveries
GROUP BY ALL
