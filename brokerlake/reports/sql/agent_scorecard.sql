-- uses: stamped_fact
WITH deals AS (
    SELECT *, count(area) OVER (PARTITION BY agent_registration_number, area) AS area_deals
    FROM stamped_fact
), listed AS (
    SELECT DISTINCT registrationnumber FROM agents WHERE registrationnumber IS NOT NULL
)
SELECT coalesce(agent_registration_number, registrationnumber) AS agent_registration_number,
       registrationnumber IS NOT NULL AS is_listed,
       count(*) FILTER (feed = 'hdb_resale') AS hdb_resale_count,
       count(*) FILTER (feed = 'hdb_rental') AS hdb_rental_count,
       count(*) FILTER (feed = 'private_rental') AS private_rental_count,
       count(*) FILTER (feed = 'private_sale') AS private_sale_count,
       count(feed) AS transaction_count,
       min(transaction_date) AS first_date,
       max(transaction_date) AS last_date,
       count(DISTINCT area) AS area_count,
       first(area ORDER BY area_deals DESC, area) AS main_area
FROM deals
FULL JOIN listed ON registrationnumber = agent_registration_number
GROUP BY ALL
