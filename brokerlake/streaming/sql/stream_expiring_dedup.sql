-- uses: deliveries
WITH sightings AS (
    SELECT DISTINCT feed, id, try_cast(trim(_accessed_at_utc, ' ') AS TIMESTAMP) AS passed_at
    FROM deliveries
    WHERE regexp_full_match(_accessed_at_utc, ' *\d{4}-\d\d-\d\d ([01]\d|2[0-3])(:[0-5]\d){2} *')
      AND year(passed_at) > 0 AND id IS NOT NULL
)
SELECT *
FROM sightings
QUALIFY coalesce(
    passed_at > lag(passed_at) OVER (PARTITION BY feed, id ORDER BY passed_at) + INTERVAL 35 DAY, true
)
