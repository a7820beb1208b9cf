WITH items AS (
    SELECT DISTINCT * FROM fetch_log
), counted AS (
    SELECT *,
           count(finished_at) FILTER (item_number >= 1)
               OVER (PARTITION BY run_id ORDER BY item_number) AS finished_so_far
    FROM items
), runs AS (
    SELECT run_id,
           max(total_items) AS total_items,
           count(finished_at) AS finished_items,
           coalesce(max(item_number) FILTER (item_number = finished_so_far), 0) AS unbroken_items,
           unbroken_items >= max(total_items) AS is_complete,
           CASE WHEN is_complete THEN unbroken_items ELSE unbroken_items // 100 * 100 END AS safe_items
    FROM counted
    GROUP BY run_id
)
SELECT runs.*, registration_number AS restart_after
FROM runs
LEFT JOIN items ON items.run_id = runs.run_id AND item_number = safe_items AND item_number > 0
