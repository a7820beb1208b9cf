-- uses: stamped_fact, stg_agents
WITH checks AS (
    SELECT feed, transaction_id, f.agent_registration_number, transaction_date,
           a.agent_registration_number IS NULL AS is_unknown,
           coalesce(agent_registration_validity_from > transaction_date, false) AS is_early,
           coalesce(agent_registration_validity_to < transaction_date, false) AS is_late
    FROM stamped_fact AS f
    LEFT JOIN stg_agents AS a ON a.agent_registration_number = f.agent_registration_number
    WHERE transaction_date IS NOT NULL
)
SELECT feed, transaction_id, agent_registration_number, transaction_date,
       CASE WHEN bool_and(is_unknown) THEN 'unknown_agent'
            WHEN bool_and(is_early) THEN 'before_start'
            WHEN bool_and(is_late) THEN 'after_end'
            ELSE 'between_periods' END AS reason
FROM checks
GROUP BY ALL
HAVING bool_and(is_unknown OR is_early OR is_late)
