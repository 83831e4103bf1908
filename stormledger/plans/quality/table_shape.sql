SELECT
    count(*) AS row_count,
    (SELECT count(*) FROM information_schema.columns WHERE table_name = 'registrations') AS column_count
FROM registrations
