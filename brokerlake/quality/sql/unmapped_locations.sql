-- DuckDB measures edits in bytes, so each character outside ASCII is first made one unused byte.
-- That is exact as long as the listed towns are ASCII.
-- uses: stamped_fact
WITH unlisted AS (
    SELECT property_town AS location_value, count(*) AS transaction_count,
           upper(regexp_replace(trim(property_town, ' '), '[^\x00-\x7f]', chr(1), 'g')) AS spelling
    FROM stamped_fact
    ANTI JOIN towns USING (property_town)
    WHERE property_town IS NOT NULL
    GROUP BY ALL
)
SELECT 'town' AS kind, location_value, transaction_count, property_town AS suggestion,
       levenshtein(spelling, property_town)::INTEGER AS edit_distance
FROM unlisted
LEFT JOIN towns ON levenshtein(spelling, property_town) <= 2
QUALIFY 1 = row_number() OVER (PARTITION BY location_value ORDER BY edit_distance, suggestion)
UNION ALL
SELECT 'district', property_district_number::VARCHAR, count(*), NULL, NULL
FROM stamped_fact
ANTI JOIN districts USING (property_district_number)
WHERE property_district_number IS NOT NULL
GROUP BY property_district_number
