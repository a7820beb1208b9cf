-- uses: stamped_fact, dim_agents, dim_agencies, dim_districts, dim_towns
SELECT test_name, failures, failures = 0 AS passed
FROM (
    SELECT 'fact_id_filled', count(*) FROM stamped_fact WHERE transaction_id IS NULL
    UNION ALL SELECT 'fact_date_filled', count(*) FROM stamped_fact WHERE transaction_date IS NULL
    UNION ALL SELECT 'towns_region_filled', count(*) FROM dim_towns WHERE region IS NULL
    UNION ALL SELECT 'districts_region_filled', count(*) FROM dim_districts WHERE region IS NULL
    UNION ALL SELECT 'fact_id_unique', count(*) FROM (
        SELECT transaction_id FROM stamped_fact GROUP BY 1 HAVING count(transaction_id) > 1)
    UNION ALL SELECT 'agents_id_unique', count(*) FROM (
        SELECT agent_id FROM dim_agents GROUP BY 1 HAVING count(agent_id) > 1)
    UNION ALL SELECT 'agencies_license_unique', count(*) FROM (
        SELECT agency_license_number FROM dim_agencies
        GROUP BY 1 HAVING count(agency_license_number) > 1)
    UNION ALL SELECT 'districts_number_unique', count(*) FROM (
        SELECT property_district_number FROM dim_districts GROUP BY 1 HAVING count(*) > 1)
    UNION ALL SELECT 'fact_agent_known', count(agent_registration_number)
        FROM stamped_fact ANTI JOIN dim_agents USING (agent_registration_number)
    UNION ALL SELECT 'contacts_agent_known', count(id) FROM mobile_numbers ANTI JOIN agents USING (id)
) AS tests (test_name, failures)
