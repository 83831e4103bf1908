SELECT
    'state' AS report,
    damaged_state_abbreviation AS segment,
    count(*) AS n,
    100 * sum(habitability_repairs_required) / count(*) AS figure
FROM damage_assessment JOIN locations USING (id)
GROUP BY segment
HAVING count(*) >= 1000

UNION ALL
SELECT 'damage', habitability_repairs_required::VARCHAR, count(*), avg(rpfvl)
FROM damage_assessment
GROUP BY habitability_repairs_required

UNION ALL
SELECT 'income', habitability_repairs_required::VARCHAR, count(*), median(gross_income)
FROM damage_assessment JOIN registrants USING (id)
WHERE gross_income > 0 AND gross_income < 200000 AND gross_income_imputed = 0
GROUP BY habitability_repairs_required

UNION ALL
SELECT 'tenure', own_rent, count(*), avg(gross_income)
FROM damage_assessment JOIN registrants USING (id)
WHERE own_rent IN ('Owner', 'Renter')
GROUP BY own_rent

UNION ALL
SELECT 'features', habitability_repairs_required::VARCHAR, count(*), 100 * count(*) / sum(count(*)) OVER ()
FROM damage_assessment JOIN registrants USING (id) JOIN locations USING (id)
WHERE habitability_repairs_required IS NOT NULL AND gross_income IS NOT NULL AND own_rent IN ('Owner', 'Renter')
GROUP BY habitability_repairs_required
