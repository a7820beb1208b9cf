-- uses: checked_pages
SELECT feed, time_bucket(INTERVAL 5 MINUTE, requested_at) AS window_start,
       count(*) AS page_count,
       count(*) FILTER (http_status IS DISTINCT FROM 200 OR verdict <> 'ok') AS failed_pages,
       coalesce(sum(record_count), 0)::BIGINT AS records,
       avg(latency_ms) AS mean_latency_ms
FROM checked_pages
GROUP BY ALL
