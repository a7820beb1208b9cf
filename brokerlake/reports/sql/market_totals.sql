-- uses: enriched_fact
SELECT grouping(feed, category, transaction_year)::INTEGER AS grouping_level,
       feed, category, transaction_year,
       count(*) AS transaction_count,
       count(DISTINCT agent_registration_number) AS agent_count,
       count(DISTINCT agency_license_number) AS agency_count
FROM (
    SELECT *, property_central_region_category AS category,
           year(transaction_date)::INTEGER AS transaction_year
    FROM enriched_fact
)
GROUP BY CUBE (feed, category, transaction_year)
HAVING count(*) > 0
