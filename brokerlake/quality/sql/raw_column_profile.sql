-- For tables that have rows. The job also lists the columns of an empty table, with counts of 0.
WITH cells AS (
    SELECT 'hdb_resale' AS source_table, *
    FROM hdb_resale UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'hdb_rental', *
    FROM hdb_rental UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'private_rental', *
    FROM private_rental UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'private_sale', *
    FROM private_sale UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'agents', *
    FROM agents UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'mobile_numbers', *
    FROM mobile_numbers UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
), counted AS (
    SELECT *, count(cell) OVER (PARTITION BY source_table, column_name, cell) AS frequency FROM cells
)
SELECT source_table, column_name,
       count(*) AS row_count,
       count(*) - count(cell) AS null_count,
       count(*) FILTER (trim(cell, ' ') = '') AS blank_count,
       count(DISTINCT cell) AS distinct_count,
       max(length(cell))::INTEGER AS max_length,
       first(cell ORDER BY frequency DESC, cell) AS top_value,
       max(frequency) AS top_count
FROM counted
GROUP BY ALL
