-- uses: stg_mobile_numbers
SELECT *
FROM stg_mobile_numbers
QUALIFY 1 = row_number() OVER (
    PARTITION BY agent_registration_number
    ORDER BY mobile_number_last_updated_at DESC, agent_mobile_number, agent_id NULLS FIRST
)
