SELECT
    own_rent,
    count(*) AS total,
    sum(habitability_repairs_required)::BIGINT AS repairs_needed,
    round(1000 * repairs_needed / total) / 10 AS repair_rate_pct,
    round(avg(gross_income)) AS avg_income
FROM registrants JOIN damage_assessment USING (id)
WHERE own_rent IN ('Owner', 'Renter')
GROUP BY own_rent
