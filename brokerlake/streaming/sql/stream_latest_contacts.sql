-- uses: latest_contacts
SELECT registration_number, agent_mobile_number AS mobile_number, agent_id AS id,
       mobile_number_last_updated_at AS _accessed_at_utc,
       count(DISTINCT mobile_numbers.mobile_number) AS numbers_seen
FROM latest_contacts
JOIN mobile_numbers ON registration_number = agent_registration_number
GROUP BY ALL
