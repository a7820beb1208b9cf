-- uses: deliveries
SELECT feed, _accessed_at_utc AS load_stamp,
       count(*) AS row_count,
       count(DISTINCT registrationnumber) AS agent_count,
       count(*) - count(id) AS null_id_rows,
       count(DISTINCT id) FILTER (_accessed_at_utc = first_stamp) AS new_ids,
       count(DISTINCT id) FILTER (_accessed_at_utc > first_stamp) AS redelivered_ids,
       count(id) - count(DISTINCT id) AS extra_rows
FROM (SELECT *, min(_accessed_at_utc) OVER (PARTITION BY feed, id) AS first_stamp FROM deliveries)
GROUP BY ALL
