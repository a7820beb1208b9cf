-- uses: enriched_fact
WITH volumes AS (
    SELECT area, year(transaction_date)::INTEGER AS transaction_year, agent_registration_number,
           agent_name, agency_name, count(*) AS transaction_count
    FROM enriched_fact
    WHERE transaction_date IS NOT NULL AND area IS NOT NULL
    GROUP BY ALL
)
SELECT area, transaction_year,
       row_number() OVER (market ORDER BY transaction_count DESC, agent_registration_number)::INTEGER
           AS place,
       agent_registration_number, agent_name, agency_name, transaction_count,
       transaction_count / sum(transaction_count) OVER market AS share
FROM volumes
WINDOW market AS (PARTITION BY area, transaction_year)
QUALIFY place <= 10
