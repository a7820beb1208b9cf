-- uses: load_contact_numbers
WITH blocks AS (
    SELECT start::VARCHAR AS first_number, least(start + 999, 98999999)::VARCHAR AS last_number
    FROM range(81034300, 99000000, 1000) AS starts (start)
), numbers AS (
    SELECT mobile_number, l.mobile_number AS listed, s.mobile_number AS held
    FROM load_contact_numbers AS l
    FULL JOIN (
        SELECT DISTINCT mobile_number FROM mobile_numbers WHERE regexp_full_match(mobile_number, '\d{8}')
    ) AS s USING (mobile_number)
)
SELECT first_number, last_number,
       count(listed) AS directory_numbers,
       count(held) AS stored_numbers,
       count(listed) FILTER (held IS NULL) AS missing_numbers
FROM blocks
LEFT JOIN numbers ON mobile_number BETWEEN first_number AND last_number
GROUP BY ALL
