SELECT * EXCLUDE (
    high_water_location, rental_assistance_end_date, rental_resource_city, rental_resource_state_abbreviation,
    rental_resource_zip_code
)
FROM registrations
WHERE inspected = 1 AND habitability_repairs_required IS NOT NULL AND id IS NOT NULL
  AND damaged_state_abbreviation IS NOT NULL AND primary_residence IS NOT NULL
