-- uses: current_entries
SELECT * EXCLUDE (profiletype, contactnumber, snapshot_date),
       '2025-05-01 00:00:00' AS _accessed_at_utc
FROM current_entries
WHERE contains(name, 'a') OR contains(name, 'A')
