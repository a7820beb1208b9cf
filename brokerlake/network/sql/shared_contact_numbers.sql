WITH sightings AS (
    SELECT DISTINCT regexp_replace(phone, '[^0-9]', '', 'g') AS phone_digits, agent, snapshot_date
    FROM (
        SELECT contactnumber, registrationnumber, snapshot_date FROM directory_entries WHERE profiletype = 2
        UNION ALL SELECT mobile_number, registration_number, NULL FROM mobile_numbers
    ) AS seen (phone, agent, snapshot_date)
    WHERE phone_digits <> '' AND agent IS NOT NULL
)
SELECT phone_digits, count(DISTINCT agent) AS agent_count, min(agent) AS first_agent,
       max(at_once) AS max_at_once
FROM (
    SELECT *, count(snapshot_date) OVER (PARTITION BY phone_digits, snapshot_date) AS at_once
    FROM sightings
)
GROUP BY phone_digits
HAVING agent_count > 1
