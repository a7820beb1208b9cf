SELECT mobile_number AS agent_mobile_number,
       id AS agent_id,
       registration_number AS agent_registration_number,
       _accessed_at_utc AS mobile_number_last_updated_at
FROM mobile_numbers
