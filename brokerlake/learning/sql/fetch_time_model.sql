-- uses: checked_pages
SELECT feed, count(*) AS page_count,
       CASE WHEN count(DISTINCT x) > 1 THEN regr_intercept(y, x) END AS base_ms,
       CASE WHEN count(DISTINCT x) > 1 THEN regr_slope(y, x) END AS ms_per_record,
       CASE WHEN count(DISTINCT x) > 1 AND count(DISTINCT y) > 1 THEN regr_r2(y, x) END AS r_squared
FROM (SELECT feed, record_count AS x, latency_ms AS y FROM checked_pages WHERE verdict = 'ok')
WHERE y IS NOT NULL
GROUP BY feed
