-- One staged agent per registration number. Nulls sort last.
-- uses: stg_agents
SELECT unnest(min(agent))
FROM stg_agents AS agent
WHERE agent_registration_number IS NOT NULL
GROUP BY agent_registration_number
