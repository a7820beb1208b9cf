-- uses: stg_agents, stg_mobile_numbers, stg_hdb_rental, stg_hdb_resale, stg_private_rental
-- uses: stg_private_sale, dim_agencies, mart_property_transactions
SELECT layer, model, CASE layer WHEN 'staging' THEN 'view' ELSE 'table' END AS materialized,
       row_count, column_count
FROM (
    VALUES ('staging', 'stg_agents', (SELECT count(*) FROM stg_agents), 12),
           ('staging', 'stg_mobile_numbers', (SELECT count(*) FROM stg_mobile_numbers), 4),
           ('staging', 'stg_hdb_rental', (SELECT count(*) FROM stg_hdb_rental), 10),
           ('staging', 'stg_hdb_resale', (SELECT count(*) FROM stg_hdb_resale), 10),
           ('staging', 'stg_private_rental', (SELECT count(*) FROM stg_private_rental), 11),
           ('staging', 'stg_private_sale', (SELECT count(*) FROM stg_private_sale), 11),
           ('dimensions', 'dim_agents', (SELECT count(*) FROM dim_agents), 10),
           ('dimensions', 'dim_agencies', (SELECT count(*) FROM dim_agencies), 5),
           ('dimensions', 'dim_districts', (SELECT count(*) FROM dim_districts), 4),
           ('dimensions', 'dim_towns', (SELECT count(*) FROM dim_towns), 3),
           ('facts', 'fact_property_transactions', (SELECT count(*) FROM fact_property_transactions), 11),
           ('marts', 'mart_property_transactions', (SELECT count(*) FROM mart_property_transactions), 22)
) AS models (layer, model, row_count, column_count)
