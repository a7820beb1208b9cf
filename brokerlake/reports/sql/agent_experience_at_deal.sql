-- uses: stamped_fact
SELECT feed, transaction_id, agent_registration_number, transaction_date,
       count(*) OVER earlier AS earlier_count,
       count(*) OVER past_year AS past_year_count,
       (transaction_date - max(transaction_date) OVER earlier)::INTEGER AS days_since_previous
FROM stamped_fact
WHERE transaction_date IS NOT NULL
WINDOW earlier AS (
    PARTITION BY agent_registration_number ORDER BY transaction_date
    RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING
), past_year AS (
    PARTITION BY agent_registration_number ORDER BY transaction_date
    RANGE BETWEEN INTERVAL 365 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING
)
