SELECT
    residence_type,
    water_level,
    count(*) AS households,
    count(*) FILTER (habitability_repairs_required = 1) / households AS repair_rate,
    avg(rpfvl) AS mean_building_loss,
    avg(ppfvl) AS mean_belongings_loss
FROM registrants JOIN damage_assessment USING (id)
WHERE water_level >= 0
GROUP BY residence_type, water_level
