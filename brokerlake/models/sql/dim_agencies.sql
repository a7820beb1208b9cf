-- uses: stg_agents
SELECT agency_license_number, agency_name,
       count(DISTINCT agent_id) AS count_agents,
       min(agent_registration_validity_from) AS earliest_agent_registration_validity_from,
       max(agent_registration_validity_to) AS latest_agent_registration_validity_to
FROM stg_agents
GROUP BY ALL
