-- uses: stamped_fact
WITH lags AS (
    SELECT feed, try_cast(left(last_updated_at_utc, 10) AS DATE) AS load_day,
           (load_day - transaction_date)::INTEGER AS lag_days
    FROM stamped_fact
    WHERE regexp_matches(last_updated_at_utc, '^\d{4}-\d\d-\d\d') AND last_updated_at_utc >= '0001'
)
SELECT feed, date_trunc('month', load_day)::DATE AS load_month,
       count(*) AS transaction_count,
       list(lag_days ORDER BY lag_days)[ceil(count(*) / 2)::BIGINT] AS median_days,
       list(lag_days ORDER BY lag_days)[ceil(95 * count(*) / 100)::BIGINT] AS p95_days,
       max(lag_days) AS max_days
FROM lags
WHERE lag_days IS NOT NULL
GROUP BY ALL
