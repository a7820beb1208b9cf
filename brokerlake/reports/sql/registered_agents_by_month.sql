-- uses: stamped_fact, stg_agents
WITH months AS (
    SELECT unnest(range(DATE '2019-01-01', DATE '2026-01-01', INTERVAL 1 MONTH))::DATE AS month_start
)
SELECT agency_license_number, month_start,
       count(DISTINCT a.agent_registration_number) AS registered_agents,
       count(DISTINCT f.agent_registration_number) AS trading_agents
FROM stg_agents AS a
JOIN months ON month_start BETWEEN agent_registration_validity_from AND agent_registration_validity_to
LEFT JOIN stamped_fact AS f
    ON f.agent_registration_number = a.agent_registration_number
   AND date_trunc('month', transaction_date) = month_start
WHERE a.agent_registration_number IS NOT NULL
GROUP BY ALL
