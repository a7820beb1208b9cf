-- uses: current_entries
SELECT place // 100 + 1 AS page_number, (place % 100 + 1)::INTEGER AS page_position,
       name, id, registrationnumber
FROM (
    SELECT *, row_number() OVER (ORDER BY name, id, registrationnumber) - 1 AS place
    FROM current_entries
)
