-- uses: checked_pages
WITH latest AS (
    SELECT run_id, feed, registration_number, page_number, verdict, record_count,
           count(*) OVER page AS attempts
    FROM checked_pages
    WINDOW page AS (PARTITION BY run_id, feed, registration_number, page_number)
    QUALIFY 1 = row_number() OVER (page ORDER BY requested_at DESC, page_id DESC)
)
SELECT run_id, feed, registration_number,
       sum(attempts)::BIGINT AS attempts,
       count(*) AS page_count,
       coalesce(sum(record_count), 0)::BIGINT AS records,
       CASE WHEN bool_or(verdict <> 'ok') THEN 'failed'
            WHEN list(page_number ORDER BY page_number) <> range(1, count(*) + 1) THEN 'gap'
            WHEN arg_max(record_count, page_number) >= 100 THEN 'cut'
            ELSE 'complete' END AS outcome
FROM latest
GROUP BY run_id, feed, registration_number
