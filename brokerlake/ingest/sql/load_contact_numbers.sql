-- uses: current_entries
SELECT contactnumber AS mobile_number, id, registrationnumber AS registration_number, name,
       '2025-05-01 00:00:00' AS _accessed_at_utc
FROM current_entries
WHERE regexp_full_match(contactnumber, '\d{8}')
  AND try_cast(contactnumber AS BIGINT) BETWEEN 81034300 AND 98999999
QUALIFY 1 = row_number() OVER (PARTITION BY contactnumber ORDER BY name, id, registrationnumber)
