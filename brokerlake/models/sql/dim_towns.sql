-- uses: stamped_fact
SELECT DISTINCT property_town, region, central_region_category
FROM stamped_fact
LEFT JOIN towns USING (property_town)
WHERE property_town IS NOT NULL
