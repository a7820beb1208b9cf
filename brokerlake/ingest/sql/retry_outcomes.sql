-- uses: checked_pages
WITH attempted AS (
    SELECT feed,
           first(verdict ORDER BY requested_at, page_id) AS first_verdict,
           count(*) AS attempts,
           (epoch_us(min(requested_at) FILTER (verdict = 'ok')) - epoch_us(min(requested_at))) / 1e6 AS wait
    FROM checked_pages
    GROUP BY feed, registration_number, page_number
)
SELECT feed, first_verdict,
       count(*) AS failed_pages,
       count(*) FILTER (attempts > 1) AS retried_pages,
       count(wait) AS recovered_pages,
       avg(wait) AS mean_recovery_seconds,
       max(wait) AS max_recovery_seconds
FROM attempted
WHERE first_verdict <> 'ok'
GROUP BY ALL
