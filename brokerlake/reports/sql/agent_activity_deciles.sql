-- uses: stamped_fact
WITH volumes AS (
    SELECT year(transaction_date)::INTEGER AS transaction_year, agent_registration_number,
           count(*) AS volume
    FROM stamped_fact
    WHERE transaction_date IS NOT NULL
    GROUP BY ALL
), placed AS (
    SELECT *,
           ceil(10 * row_number() OVER (whole ORDER BY volume) / count(*) OVER whole)::INTEGER AS decile
    FROM volumes
    WINDOW whole AS (PARTITION BY transaction_year)
)
SELECT transaction_year, decile,
       count(*) AS agent_count,
       sum(volume)::BIGINT AS transaction_count,
       min(volume) AS min_volume,
       max(volume) AS max_volume,
       sum(sum(volume)) OVER (PARTITION BY transaction_year ORDER BY decile)
           / sum(sum(volume)) OVER (PARTITION BY transaction_year) AS cumulative_share
FROM placed
GROUP BY transaction_year, decile
