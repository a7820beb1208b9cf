-- uses: enriched_fact
WITH volumes AS (
    SELECT feed, year(transaction_date)::INTEGER AS transaction_year, agency_license_number,
           count(*) AS transaction_count, count(DISTINCT agent_registration_number) AS agent_count
    FROM enriched_fact
    WHERE transaction_date IS NOT NULL
    GROUP BY ALL
)
SELECT *,
       transaction_count / sum(transaction_count) OVER (PARTITION BY feed, transaction_year) AS share,
       CASE WHEN agency_license_number IS NOT NULL THEN rank() OVER (
           PARTITION BY feed, transaction_year, agency_license_number IS NULL
           ORDER BY transaction_count DESC
       ) END AS share_rank
FROM volumes
