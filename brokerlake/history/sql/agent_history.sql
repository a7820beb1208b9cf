-- uses: agent_listings
WITH islands AS (
    SELECT *,
           step - row_number() OVER (
               PARTITION BY registrationnumber, licensenumber, currentea, name, contactnumber
               ORDER BY step
           ) AS island
    FROM agent_listings
)
SELECT registrationnumber,
       row_number() OVER (PARTITION BY registrationnumber ORDER BY min(step))::INTEGER AS version_number,
       min(snapshot_date) AS valid_from,
       last(next_date ORDER BY step) AS valid_to,
       licensenumber, currentea, name, contactnumber
FROM islands
GROUP BY registrationnumber, licensenumber, currentea, name, contactnumber, island
