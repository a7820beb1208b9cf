-- uses: deliveries
WITH deals AS (
    SELECT feed, min(registrationnumber) AS agent_a, max(registrationnumber) AS agent_b
    FROM deliveries
    WHERE id IS NOT NULL
    GROUP BY feed, id
    HAVING count(DISTINCT registrationnumber) = 2
)
SELECT agent_a, agent_b, count(*) AS shared_deals, count(DISTINCT feed)::INTEGER AS feed_count,
       coalesce(list_has_any(
           (SELECT list(licensenumber) FROM agents WHERE registrationnumber = agent_a),
           (SELECT list(licensenumber) FROM agents WHERE registrationnumber = agent_b)
       ), false) AS same_agency
FROM deals
GROUP BY agent_a, agent_b
