-- The deduplicated mart, with each row's feed and area.
-- uses: stamped_fact, unique_agents, latest_contacts
SELECT f.* EXCLUDE (property_type, client, agent_registration_number, last_updated_at_utc),
       coalesce(d.region, t.region) AS property_region,
       coalesce(d.central_region_category, t.central_region_category)
           AS property_central_region_category,
       f.property_type, f.client, a.agent_id, f.agent_registration_number, a.agent_name,
       a.agent_alias, a.agent_registration_validity_from, a.agent_registration_validity_to,
       a.agent_photo_url, c.agent_mobile_number, a.agency_license_number, a.agency_name
FROM stamped_fact AS f
LEFT JOIN unique_agents AS a ON a.agent_registration_number = f.agent_registration_number
LEFT JOIN latest_contacts AS c
    ON c.agent_registration_number = a.agent_registration_number AND c.agent_id = a.agent_id
LEFT JOIN districts AS d ON d.property_district_number = f.property_district_number
LEFT JOIN towns AS t ON t.property_town = f.property_town
