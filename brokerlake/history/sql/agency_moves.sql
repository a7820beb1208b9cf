-- uses: stamped_fact, agent_history
WITH moves AS (
    SELECT registrationnumber, valid_from AS move_date,
           lag(licensenumber) OVER (PARTITION BY registrationnumber ORDER BY valid_from) AS from_license,
           licensenumber AS to_license
    FROM agent_history
    WHERE licensenumber IS NOT NULL
    QUALIFY from_license <> to_license
)
SELECT move_date, from_license, to_license,
       count(DISTINCT registrationnumber) AS agent_count, count(feed) AS prior_transactions
FROM moves
LEFT JOIN stamped_fact
    ON agent_registration_number = registrationnumber
   AND transaction_date BETWEEN move_date - 365 AND move_date - 1
GROUP BY ALL
