SELECT *
FROM locations
JOIN registrants USING (id)
JOIN damage_assessment USING (id)
JOIN assistance_outcomes USING (id)
