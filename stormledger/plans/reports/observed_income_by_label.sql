SELECT id, gross_income, habitability_repairs_required
FROM registrants JOIN damage_assessment USING (id)
WHERE gross_income > 0 AND gross_income < 200000 AND gross_income_imputed = 0
