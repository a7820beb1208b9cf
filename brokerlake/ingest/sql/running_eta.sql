-- Times are counted from the year 1, so that integer division cuts them down and not towards 1970.
WITH items AS (
    SELECT DISTINCT run_id, item_number,
           greatest(total_items - item_number, 0) AS items_left,
           epoch_us(finished_at)::HUGEINT - epoch_us(TIMESTAMP '0001-01-01') AS finish,
           epoch_us(finished_at) - epoch_us(started_at) AS duration
    FROM fetch_log
    WHERE finished_at IS NOT NULL
), progress AS (
    SELECT *,
           sum(duration) OVER so_far AS spent,
           count(*) OVER so_far AS done,
           finish * done + spent * items_left AS scaled_end,
           scaled_end // (done * 1000000) AS end_second
    FROM items
    WINDOW so_far AS (PARTITION BY run_id ORDER BY item_number)
)
SELECT run_id, item_number,
       round_even(duration / 100000, 0) / 10 AS last_seconds,
       spent / done / 1000000 AS mean_seconds,
       items_left,
       CASE WHEN scaled_end >= 0 AND end_second < 315537897600
            THEN strftime(make_timestamp(((end_second - 62135596800) * 1000000)::BIGINT),
                          '%Y-%m-%d %H:%M:%S') END AS eta
FROM progress
