SELECT DISTINCT * REPLACE (
    coalesce(water_level, 0) AS water_level,
    coalesce(foundation_damage_amount, 0) AS foundation_damage_amount,
    coalesce(roof_damage_amount, 0) AS roof_damage_amount,
    coalesce(rpfvl, 0) AS rpfvl,
    coalesce(ppfvl, 0) AS ppfvl
)
FROM inspection_events
WHERE id IS NOT NULL AND damaged_state_abbreviation IS NOT NULL AND habitability_repairs_required IS NOT NULL
