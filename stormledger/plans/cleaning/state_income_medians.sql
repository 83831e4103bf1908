SELECT damaged_state_abbreviation, median(gross_income) AS median_income, count(*) AS income_rows
FROM registrations
WHERE gross_income > 0
GROUP BY damaged_state_abbreviation
