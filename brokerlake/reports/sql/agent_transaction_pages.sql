-- uses: stamped_fact
SELECT feed, agent_registration_number,
       place // 100 + 1 AS page_number, (place % 100 + 1)::INTEGER AS page_position,
       transaction_id, transaction_date
FROM (
    SELECT *,
           row_number() OVER (
               PARTITION BY feed, agent_registration_number
               ORDER BY transaction_date DESC NULLS LAST, transaction_id NULLS LAST
           ) - 1 AS place
    FROM stamped_fact
)
