WITH items AS (
    SELECT *, finished_at > lag(finished_at) OVER (PARTITION BY run_id ORDER BY finished_at)
                            + INTERVAL 60 SECOND AS follows_stall
    FROM (SELECT DISTINCT * FROM fetch_log WHERE finished_at IS NOT NULL)
), numbered AS (
    SELECT *, count(*) FILTER (follows_stall) OVER (PARTITION BY run_id ORDER BY finished_at) AS stalls
    FROM items
)
SELECT run_id, min(finished_at) AS session_start, max(finished_at) AS session_end,
       count(*) AS item_count, min(item_number) AS first_item, max(item_number) AS last_item
FROM numbered
GROUP BY run_id, stalls
