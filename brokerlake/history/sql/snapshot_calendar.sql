-- The directory's snapshots, numbered in order.
SELECT snapshot_date,
       row_number() OVER (ORDER BY snapshot_date) AS step,
       lead(snapshot_date) OVER (ORDER BY snapshot_date) AS next_date
FROM (SELECT DISTINCT snapshot_date FROM directory_entries)
