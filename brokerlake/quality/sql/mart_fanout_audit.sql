-- uses: stamped_fact, dim_agents, dim_districts
SELECT *, count(*) AS fact_rows, count(*) * agent_factor * district_factor AS mart_rows
FROM (
    SELECT feed,
           (SELECT greatest(count(*), 1) FROM dim_agents AS a
            WHERE a.agent_registration_number = f.agent_registration_number) AS agent_factor,
           (SELECT greatest(count(*), 1) FROM dim_districts AS d
            WHERE d.property_district_number = coalesce(f.property_district_number, 0)) AS district_factor
    FROM stamped_fact AS f
)
GROUP BY feed, agent_factor, district_factor
