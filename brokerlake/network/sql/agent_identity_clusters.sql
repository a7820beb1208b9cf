WITH RECURSIVE holdings (agent, link) AS (
    SELECT registrationnumber, 'id ' || nullif(id, '') FROM agents
    UNION ALL SELECT registration_number, 'id ' || nullif(id, '') FROM mobile_numbers
    UNION ALL SELECT registration_number, 'mobile ' || nullif(mobile_number, '') FROM mobile_numbers
), reach (agent, other) AS (
    SELECT agent, agent FROM holdings WHERE agent IS NOT NULL
    UNION
    SELECT reach.agent, b.agent
    FROM reach
    JOIN holdings AS a ON a.agent = reach.other
    JOIN holdings AS b ON b.link = a.link AND b.agent IS NOT NULL
)
SELECT agent AS registration_number, min(other) AS cluster_id, count(*) AS cluster_size
FROM reach
GROUP BY agent
