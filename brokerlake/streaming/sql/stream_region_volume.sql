-- uses: typed_deliveries
SELECT feed, coalesce(d.region, t.region) AS region,
       date_trunc('month', transaction_date)::DATE AS month_start,
       count(DISTINCT id) AS transaction_count
FROM typed_deliveries
LEFT JOIN districts AS d USING (property_district_number)
LEFT JOIN towns AS t ON t.property_town = town
WHERE id IS NOT NULL AND transaction_date IS NOT NULL
GROUP BY ALL
