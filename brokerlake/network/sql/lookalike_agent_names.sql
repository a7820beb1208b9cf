-- Names are one edit apart if cutting the same place out of both, or one place out of the longer,
-- makes them equal.
WITH spelled AS (
    SELECT DISTINCT registrationnumber AS agent,
           translate(regexp_replace(trim(name, ' '), ' +', ' ', 'g'),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS spelling
    FROM agents
    WHERE agent IS NOT NULL AND spelling <> ''
), cuts AS (
    SELECT agent, place, left(spelling, place) || substr(spelling, place + 2) AS rest
    FROM (SELECT *, unnest(range(length(spelling))) AS place FROM spelled)
), matches (one, other, distance) AS (
    SELECT a.agent, b.agent, 0 FROM spelled AS a JOIN spelled AS b USING (spelling)
    UNION ALL SELECT a.agent, b.agent, 1 FROM cuts AS a JOIN cuts AS b USING (place, rest)
    UNION ALL SELECT a.agent, b.agent, 1 FROM cuts AS a JOIN spelled AS b ON b.spelling = a.rest
)
SELECT least(one, other) AS agent_a, greatest(one, other) AS agent_b, min(distance) AS distance
FROM matches
WHERE one <> other
GROUP BY ALL
