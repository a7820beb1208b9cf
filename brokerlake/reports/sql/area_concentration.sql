-- uses: enriched_fact
WITH shares AS (
    SELECT area, year(transaction_date)::INTEGER AS transaction_year, agency_license_number,
           count(*) AS deals,
           count(*) / sum(count(*)) OVER (PARTITION BY area, transaction_year) AS share
    FROM enriched_fact
    WHERE transaction_date IS NOT NULL AND area IS NOT NULL AND agency_license_number IS NOT NULL
    GROUP BY area, transaction_year, agency_license_number
)
SELECT area, transaction_year,
       sum(deals)::BIGINT AS transaction_count,
       count(*) AS agency_count,
       sum(share * share) AS concentration,
       first(agency_license_number ORDER BY deals DESC, agency_license_number) AS top_license,
       max(share) AS top_share
FROM shares
GROUP BY ALL
