-- uses: deliveries
WITH checked AS (
    SELECT feed AS source_table,
           unnest(['transactiondate', 'district']) AS column_name,
           unnest([transactiondate, district]) AS raw_value
    FROM deliveries
    UNION ALL
    SELECT 'agents',
           unnest(['validitydatestart', 'validitydateend', '_accessed_at_utc']),
           unnest([validitydatestart, validitydateend, _accessed_at_utc])
    FROM agents
)
SELECT *, count(*) AS row_count
FROM checked
WHERE raw_value IS NOT NULL AND (
    CASE column_name
        WHEN 'district' THEN regexp_full_match(raw_value, ' *\d{1,18} *')
        WHEN '_accessed_at_utc'
            THEN regexp_full_match(raw_value, ' *\d{4}-\d\d-\d\d ([01]\d|2[0-3])(:[0-5]\d){2} *')
                 AND year(try_cast(trim(raw_value, ' ') AS TIMESTAMP)) > 0
        ELSE regexp_matches(raw_value, '^\d{4}-\d\d-\d\d')
             AND year(try_cast(left(raw_value, 10) AS DATE)) > 0
    END
) IS NOT TRUE
GROUP BY ALL
