SELECT
    habitability_repairs_required AS repairs_required,
    count(*) AS n,
    round(1000 * sum(flood_damage) / count(flood_damage)) / 10 AS pct_flood,
    round(1000 * sum(foundation_damage) / count(foundation_damage)) / 10 AS pct_foundation,
    round(1000 * sum(roof_damage) / count(roof_damage)) / 10 AS pct_roof,
    round(1000 * sum(destroyed) / count(destroyed)) / 10 AS pct_destroyed,
    round(100 * sum(water_level) / count(water_level)) / 100 AS avg_water_level,
    round(avg(rpfvl), 2) AS avg_rpfvl
FROM damage_assessment
GROUP BY repairs_required
