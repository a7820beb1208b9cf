-- uses: deliveries
WITH sided AS (
    SELECT DISTINCT feed, id, registrationnumber, _accessed_at_utc,
           translate(trim(client, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS side
    FROM deliveries
    WHERE id IS NOT NULL AND side <> ''
), writes AS (
    SELECT * EXCLUDE (side), string_agg(side, '|' ORDER BY side) AS sides
    FROM sided
    GROUP BY ALL
    HAVING count(*) > 1
)
SELECT feed, id, registrationnumber,
       min(_accessed_at_utc) AS first_stamp, arg_min(sides, _accessed_at_utc) AS sides
FROM writes
GROUP BY ALL
