-- uses: enriched_fact
WITH months AS (
    SELECT feed, property_region, date_trunc('month', transaction_date)::DATE AS month_start,
           count(*) AS transaction_count, count(DISTINCT agent_registration_number) AS agent_count
    FROM enriched_fact
    WHERE transaction_date IS NOT NULL
    GROUP BY ALL
), pairs AS (
    SELECT m.*, e.transaction_count AS earlier, date_diff('month', e.month_start, m.month_start) AS age
    FROM months AS m
    JOIN months AS e ON e.feed = m.feed AND e.property_region IS NOT DISTINCT FROM m.property_region
)
SELECT feed, property_region, month_start, transaction_count, agent_count,
       coalesce(max(earlier) FILTER (age = 12), 0) AS year_ago_count,
       (transaction_count - year_ago_count) / nullif(year_ago_count, 0) AS growth,
       (sum(earlier) FILTER (age BETWEEN 0 AND 11))::BIGINT AS trailing_count
FROM pairs
GROUP BY feed, property_region, month_start, transaction_count, agent_count
