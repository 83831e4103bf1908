SELECT habitability_repairs_required AS repairs_required, count(*) AS n, median(gross_income) AS median_income
FROM registrants JOIN damage_assessment USING (id)
WHERE gross_income > 0 AND gross_income < 200000 AND gross_income_imputed = 0 AND repairs_required IN (0, 1)
GROUP BY repairs_required
