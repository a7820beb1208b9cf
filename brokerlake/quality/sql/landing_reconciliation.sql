-- uses: deliveries, unnest_landed_pages
WITH ids AS (
    SELECT feed, registrationnumber AS registration_number, l.id AS landed, h.id AS held
    FROM (SELECT DISTINCT feed, registrationnumber, id FROM unnest_landed_pages) AS l
    FULL JOIN (SELECT DISTINCT feed, registrationnumber, id FROM deliveries) AS h
        USING (feed, registrationnumber, id)
)
SELECT feed, registration_number,
       count(*) FILTER (landed = held) AS in_both,
       count(landed) - in_both AS only_landed,
       count(held) - in_both AS only_held
FROM (SELECT DISTINCT feed, registration_number FROM checked_pages WHERE verdict = 'ok')
LEFT JOIN ids USING (feed, registration_number)
GROUP BY feed, registration_number
