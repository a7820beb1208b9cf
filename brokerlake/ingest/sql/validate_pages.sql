-- uses: checked_pages
SELECT page_id, feed, http_status, verdict, record_count,
       record_count < 100 AS is_last,
       json_extract_string(records[1], '$.id') AS first_id
FROM checked_pages
