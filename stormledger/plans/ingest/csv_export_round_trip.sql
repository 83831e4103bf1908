SELECT
    nullif(id, '') AS id,
    disaster_number,
    nullif(damaged_city, '') AS damaged_city,
    nullif(damaged_state_abbreviation, '') AS damaged_state_abbreviation,
    nullif(damaged_zip_code, '') AS damaged_zip_code,
    census_block_id,
    census_year
FROM locations
