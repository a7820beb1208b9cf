-- uses: stamped_fact
WITH members AS (
    SELECT licensenumber, registrationnumber, count(feed) AS volume
    FROM (SELECT DISTINCT licensenumber, registrationnumber FROM agents)
    LEFT JOIN stamped_fact
        ON agent_registration_number = registrationnumber AND year(transaction_date) = 2024
    WHERE licensenumber IS NOT NULL AND registrationnumber IS NOT NULL
    GROUP BY ALL
)
SELECT licensenumber AS agency_license_number,
       count(*) AS agent_count,
       count(*) FILTER (volume = 0) AS idle_agents,
       sum(volume)::BIGINT AS transaction_count,
       avg(volume) AS mean_volume,
       median(volume) AS median_volume,
       max(volume) AS max_volume
FROM members
GROUP BY ALL
