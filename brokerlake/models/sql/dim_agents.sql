-- uses: stg_agents
SELECT a.* EXCLUDE (agent_awards, agent_disciplinary_actions, agency_name, agency_license_number,
                    last_updated_at_utc),
       m.mobile_number AS agent_mobile_number, a.agency_license_number, a.agency_name
FROM stg_agents AS a
LEFT JOIN mobile_numbers AS m ON m.id = a.agent_id
