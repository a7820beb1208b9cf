-- uses: stamped_fact
SELECT DISTINCT property_district_number, property_general_location, region, central_region_category
FROM stamped_fact
LEFT JOIN districts USING (property_district_number)
WHERE property_district_number IS NOT NULL
