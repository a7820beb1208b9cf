-- The individual agents in the directory's latest snapshot.
SELECT *
FROM directory_entries
WHERE profiletype = 2 AND snapshot_date = (SELECT max(snapshot_date) FROM directory_entries)
