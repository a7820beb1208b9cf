-- uses: checked_pages
SELECT i.run_id, i.item_number, i.registration_number,
       count(page_id) AS page_count,
       (count(DISTINCT feed) FILTER (verdict = 'ok'))::INTEGER AS ok_feeds
FROM (SELECT DISTINCT * FROM fetch_log WHERE finished_at IS NOT NULL) AS i
LEFT JOIN checked_pages AS p
    ON p.run_id = i.run_id AND p.registration_number = i.registration_number
   AND p.requested_at BETWEEN i.started_at AND i.finished_at
GROUP BY ALL
