-- uses: fact_property_transactions, dim_agents, dim_districts, dim_towns
SELECT f.* EXCLUDE (property_type, client, agent_registration_number),
       coalesce(d.region, t.region) AS property_region,
       coalesce(d.central_region_category, t.central_region_category)
           AS property_central_region_category,
       f.property_type, f.client,
       a.* REPLACE (f.agent_registration_number AS agent_registration_number)
FROM fact_property_transactions AS f
LEFT JOIN dim_agents AS a ON a.agent_registration_number = f.agent_registration_number
LEFT JOIN dim_districts AS d ON d.property_district_number = coalesce(f.property_district_number, 0)
LEFT JOIN dim_towns AS t ON t.property_town = coalesce(f.property_town, ' ')
