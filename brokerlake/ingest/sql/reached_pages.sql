-- The latest attempt at each page that paging from 1 gets to: all pages before it are full.
-- uses: checked_pages
WITH latest AS (
    SELECT page_id, feed, registration_number, page_number, verdict, record_count
    FROM checked_pages
    WHERE page_number >= 1
      AND feed IN ('hdb_resale', 'hdb_rental', 'private_rental', 'private_sale')
    QUALIFY 1 = row_number() OVER (
        PARTITION BY feed, registration_number, page_number ORDER BY requested_at DESC, page_id DESC
    )
)
SELECT *
FROM latest
QUALIFY page_number - 1 = count(*) FILTER (record_count >= 100) OVER (
    PARTITION BY feed, registration_number ORDER BY page_number
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
)
