WITH findings (check_name, table_name, column_name, observed) AS (
    SELECT 'row_count', 'registrants', NULL, count(*) FROM registrants
    UNION ALL
    SELECT 'row_count', 'damage_assessment', NULL, count(*) FROM damage_assessment
    UNION ALL
    SELECT 'row_count', 'assistance_outcomes', NULL, count(*) FROM assistance_outcomes
    UNION ALL
    SELECT 'row_count', 'locations', NULL, count(*) FROM locations
    UNION ALL
    SELECT 'unique_key', 'registrants', 'id', count(*)
    FROM (SELECT id FROM registrants GROUP BY id HAVING count(*) > 1)
    UNION ALL
    SELECT 'unique_key', 'damage_assessment', 'id', count(*)
    FROM (SELECT id FROM damage_assessment GROUP BY id HAVING count(*) > 1)
    UNION ALL
    SELECT 'unique_key', 'assistance_outcomes', 'id', count(*)
    FROM (SELECT id FROM assistance_outcomes GROUP BY id HAVING count(*) > 1)
    UNION ALL
    SELECT 'unique_key', 'locations', 'id', count(*)
    FROM (SELECT id FROM locations GROUP BY id HAVING count(*) > 1)
    UNION ALL
    SELECT 'not_null', 'damage_assessment', 'habitability_repairs_required', count(*)
    FROM damage_assessment WHERE habitability_repairs_required IS NULL
    UNION ALL
    SELECT 'not_null', 'assistance_outcomes', 'rental_assistance_eligible', count(*)
    FROM assistance_outcomes WHERE rental_assistance_eligible IS NULL
    UNION ALL
    SELECT 'not_null', 'registrants', 'gross_income', count(*)
    FROM registrants WHERE gross_income IS NULL
)
SELECT
    *,
    CASE check_name
        WHEN 'row_count' THEN count(DISTINCT observed) OVER (PARTITION BY check_name) = 1
        ELSE observed = 0
    END AS passed
FROM findings
