-- One entry per agent and snapshot.
-- uses: snapshot_calendar
SELECT registrationnumber, snapshot_date, step, next_date, licensenumber, currentea, name, contactnumber
FROM directory_entries
JOIN snapshot_calendar USING (snapshot_date)
WHERE profiletype = 2 AND registrationnumber IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY registrationnumber, step ORDER BY licensenumber, currentea, name, contactnumber
)
