SELECT id AS agent_id,
       registrationnumber AS agent_registration_number,
       name AS agent_name,
       businessname AS agent_alias,
       CASE WHEN regexp_matches(validitydatestart, '^\d{4}-\d\d-\d\d') AND validitydatestart >= '0001'
            THEN try_cast(left(validitydatestart, 10) AS DATE) END AS agent_registration_validity_from,
       CASE WHEN regexp_matches(validitydateend, '^\d{4}-\d\d-\d\d') AND validitydateend >= '0001'
            THEN try_cast(left(validitydateend, 10) AS DATE) END AS agent_registration_validity_to,
       awards AS agent_awards,
       disciplinaryactions AS agent_disciplinary_actions,
       'https://register.example/profile/' || id || '/photo' AS agent_photo_url,
       currentea AS agency_name,
       licensenumber AS agency_license_number,
       CASE WHEN regexp_full_match(_accessed_at_utc, ' *\d{4}-\d\d-\d\d ([01]\d|2[0-3])(:[0-5]\d){2} *')
                 AND trim(_accessed_at_utc, ' ') >= '0001'
            THEN try_cast(trim(_accessed_at_utc, ' ') AS TIMESTAMP) END AS last_updated_at_utc
FROM agents
