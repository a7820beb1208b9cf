-- uses: paged_records
SELECT *, '2025-05-01 00:00:00' AS _accessed_at_utc
FROM paged_records
WHERE registrationnumber > 'R011469G'
  AND registrationnumber IN (SELECT registrationnumber FROM agents)
