-- uses: stamped_fact
SELECT hdb_or_private, rental_or_resale, transaction_id, transaction_date, property_town,
       property_type, client, transaction_type, agent_registration_number, last_updated_at_utc
FROM stamped_fact
WHERE feed = 'hdb_rental'
