-- uses: stamped_fact, agent_history
SELECT feed, transaction_id, transaction_date, agent_registration_number,
       CASE WHEN h.valid_from IS NOT NULL THEN 'listed'
            WHEN transaction_date IS NULL THEN 'no_date'
            WHEN earliest.valid_from IS NULL THEN 'unknown_agent'
            WHEN transaction_date < earliest.valid_from THEN 'before_history'
            ELSE 'not_listed' END AS basis,
       h.licensenumber AS agency_license_number,
       h.currentea AS agency_name
FROM stamped_fact
LEFT JOIN agent_history AS h
    ON h.registrationnumber = agent_registration_number
   AND h.valid_from <= transaction_date AND transaction_date < coalesce(h.valid_to, DATE 'infinity')
LEFT JOIN agent_history AS earliest
    ON earliest.registrationnumber = agent_registration_number AND earliest.version_number = 1
