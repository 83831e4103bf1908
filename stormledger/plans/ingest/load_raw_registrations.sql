WITH split AS (
    SELECT *,
        regexp_full_match(',' || line, '(,("([^"]|"")*"|[^",][^,]*|))+') AS is_closed,
        [CASE WHEN field[1] = '"' THEN replace(field[2:-2], '""', '"') ELSE field END
            FOR field IN regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1)] AS fields
    FROM registration_lines
),
layout AS (
    SELECT ordinal_position AS ordinal, column_name, data_type
    FROM information_schema.columns
    WHERE table_name = 'registrations'
),
misfits AS (
    SELECT line_id, arg_min(column_name, ordinal) AS bad_column
    FROM (SELECT line_id, unnest(fields) AS field, generate_subscripts(fields, 1) AS ordinal FROM split)
    JOIN layout USING (ordinal)
    WHERE field <> '' AND NOT CASE data_type
        WHEN 'VARCHAR' THEN true
        WHEN 'BIGINT' THEN regexp_full_match(field, '-?[0-9]+') AND TRY_CAST(field AS BIGINT) IS NOT NULL
        WHEN 'DOUBLE' THEN regexp_full_match(field, '-?[0-9]+(\.[0-9]+)?')
        ELSE try_strptime(field, ['%Y-%m-%dT%H:%M:%S.%fZ', '%Y-%m-%dT%H:%M:%SZ']) IS NOT NULL
    END
    GROUP BY line_id
),
judged AS (
    SELECT *,
        CASE
            WHEN line = '' THEN 'empty'
            WHEN NOT is_closed THEN 'unclosed_quote'
            WHEN len(fields) > 42 THEN 'too_many_fields'
            WHEN bad_column IS NOT NULL THEN 'bad_value'
        END AS reason
    FROM split LEFT JOIN misfits USING (line_id)
)
SELECT
    nullif(fields[1], '')::BIGINT AS disaster_number,
    nullif(fields[2], '') AS damaged_city,
    nullif(fields[3], '') AS damaged_state_abbreviation,
    nullif(fields[4], '') AS damaged_zip_code,
    nullif(fields[5], '')::BIGINT AS household_composition,
    nullif(fields[6], '')::BIGINT AS gross_income,
    nullif(fields[7], '')::BIGINT AS special_needs,
    nullif(fields[8], '') AS own_rent,
    nullif(fields[9], '') AS residence_type,
    nullif(fields[10], '')::BIGINT AS home_owners_insurance,
    nullif(fields[11], '')::BIGINT AS flood_insurance,
    nullif(fields[12], '')::BIGINT AS inspected,
    nullif(fields[13], '')::DOUBLE AS rpfvl,
    nullif(fields[14], '')::BIGINT AS habitability_repairs_required,
    nullif(fields[15], '')::BIGINT AS destroyed,
    nullif(fields[16], '')::BIGINT AS water_level,
    nullif(fields[17], '') AS high_water_location,
    nullif(fields[18], '')::BIGINT AS flood_damage,
    nullif(fields[19], '')::BIGINT AS foundation_damage,
    nullif(fields[20], '')::DOUBLE AS foundation_damage_amount,
    nullif(fields[21], '')::BIGINT AS roof_damage,
    nullif(fields[22], '')::DOUBLE AS roof_damage_amount,
    nullif(fields[23], '')::BIGINT AS tsa_eligible,
    nullif(fields[24], '')::BIGINT AS tsa_checked_in,
    nullif(fields[25], '')::BIGINT AS rental_assistance_eligible,
    nullif(fields[26], '')::DOUBLE AS rental_assistance_amount,
    nullif(fields[27], '')::BIGINT AS repair_assistance_eligible,
    nullif(fields[28], '')::DOUBLE AS repair_amount,
    nullif(fields[29], '')::BIGINT AS replacement_assistance_eligible,
    nullif(fields[30], '')::DOUBLE AS replacement_amount,
    nullif(fields[31], '')::BIGINT AS sba_eligible,
    nullif(fields[32], '') AS renter_damage_level,
    nullif(fields[33], '')::TIMESTAMPTZ AS rental_assistance_end_date,
    nullif(fields[34], '') AS rental_resource_city,
    nullif(fields[35], '') AS rental_resource_state_abbreviation,
    nullif(fields[36], '') AS rental_resource_zip_code,
    nullif(fields[37], '')::BIGINT AS primary_residence,
    nullif(fields[38], '')::BIGINT AS personal_property_eligible,
    nullif(fields[39], '')::DOUBLE AS ppfvl,
    nullif(fields[40], '')::BIGINT AS census_block_id,
    nullif(fields[41], '') AS id,
    nullif(fields[42], '')::BIGINT AS census_year
FROM judged
WHERE line_no > 1 AND reason IS NULL
