-- uses: stamped_fact
WITH active AS (
    SELECT DISTINCT agent_registration_number AS agent,
           date_trunc('quarter', transaction_date)::DATE AS quarter_start
    FROM stamped_fact
    WHERE transaction_date IS NOT NULL
), members AS (
    SELECT agent, min(quarter_start) AS cohort_start,
           count(*) OVER (PARTITION BY min(quarter_start)) AS cohort_size
    FROM active
    GROUP BY agent
)
SELECT cohort_start,
       date_diff('quarter', cohort_start, quarter_start)::INTEGER AS quarters_since,
       cohort_size,
       count(*) AS active_agents,
       count(*) / cohort_size AS retention
FROM active
JOIN members USING (agent)
GROUP BY cohort_start, quarters_since, cohort_size
