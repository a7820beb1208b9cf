-- uses: co_broking_pairs
WITH RECURSIVE arcs (agent, partner, deals) AS (
    SELECT agent_a, agent_b, shared_deals FROM co_broking_pairs
    UNION ALL SELECT agent_b, agent_a, shared_deals FROM co_broking_pairs
), nodes AS (
    SELECT agent, count(*) AS partner_count, sum(deals)::BIGINT AS shared_deals, count(*) OVER () AS n
    FROM arcs
    GROUP BY agent
), ranks (step, agent, influence) AS (
    SELECT 0, agent, 1 / n FROM nodes
    UNION ALL
    SELECT step + 1, partner, 0.15 / n + 0.85 * sum(influence * deals / shared_deals)
    FROM ranks JOIN arcs USING (agent) JOIN nodes USING (agent)
    WHERE step < 20
    GROUP BY step, partner, n
)
SELECT agent AS agent_registration_number, partner_count, shared_deals, influence
FROM ranks
JOIN nodes USING (agent)
WHERE step = 20
