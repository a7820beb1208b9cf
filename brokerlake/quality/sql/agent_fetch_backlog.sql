-- uses: stamped_fact
WITH listed AS (
    SELECT registrationnumber, max(finished_at)::DATE AS last_fetched_on
    FROM agents
    LEFT JOIN fetch_log ON registration_number = registrationnumber
    WHERE registrationnumber IS NOT NULL
    GROUP BY registrationnumber
), paced AS (
    SELECT registrationnumber, last_fetched_on, count(feed) AS deals
    FROM listed
    LEFT JOIN stamped_fact
        ON agent_registration_number = registrationnumber
       AND transaction_date BETWEEN last_fetched_on - 364 AND last_fetched_on
    GROUP BY ALL
)
SELECT registrationnumber AS agent_registration_number, last_fetched_on,
       ((SELECT max(finished_at)::DATE FROM fetch_log) - last_fetched_on)::INTEGER AS days_stale,
       CASE WHEN last_fetched_on IS NOT NULL THEN deals END AS recent_deals,
       deals * ((SELECT max(finished_at)::DATE FROM fetch_log) - last_fetched_on) / 365 AS expected_missing
FROM paced
