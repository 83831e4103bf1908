WITH key_columns AS (
    SELECT
        own_rent,
        residence_type,
        damaged_state_abbreviation,
        rental_assistance_eligible::VARCHAR AS rental_assistance_eligible,
        habitability_repairs_required::VARCHAR AS habitability_repairs_required
    FROM registrations
),
counts AS (
    SELECT column_name, value_text, count(*) AS n
    FROM (UNPIVOT key_columns ON COLUMNS(*) INTO NAME column_name VALUE value_text)
    GROUP BY column_name, value_text
)
SELECT
    *,
    round(1000 * n / sum(n) OVER (PARTITION BY column_name)) / 10 AS pct,
    row_number() OVER (PARTITION BY column_name ORDER BY n DESC, value_text) AS sort_order
FROM counts
QUALIFY sort_order <= 10
