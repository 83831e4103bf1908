SELECT
    CASE grouping(damaged_state_abbreviation, disaster_number) WHEN 0 THEN 'disaster' WHEN 1 THEN 'state' ELSE 'all' END
        AS grain,
    damaged_state_abbreviation AS state,
    disaster_number,
    count(*) AS households,
    count(*) FILTER (rental_assistance_amount > 0 OR repair_amount > 0 OR replacement_amount > 0) AS aided,
    count(*) FILTER (tsa_checked_in = 1) AS sheltered,
    sum(rental_assistance_amount) AS rental_total,
    sum(repair_amount) AS repair_total,
    sum(replacement_amount) AS replacement_total
FROM assistance_outcomes JOIN locations USING (id)
GROUP BY ROLLUP (damaged_state_abbreviation, disaster_number)
HAVING households > 0
