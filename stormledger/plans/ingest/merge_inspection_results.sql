WITH latest AS (
    SELECT *
    FROM inspection_events
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY inspected_at DESC NULLS LAST, event_id DESC) = 1
)
SELECT
    id, 1::BIGINT AS inspected, habitability_repairs_required, destroyed, water_level, flood_damage,
    foundation_damage, foundation_damage_amount, roof_damage, roof_damage_amount, rpfvl, ppfvl, event_id
FROM latest JOIN (SELECT id FROM registrations) USING (id)
UNION ALL
SELECT
    id, inspected, habitability_repairs_required, destroyed, water_level, flood_damage, foundation_damage,
    foundation_damage_amount, roof_damage, roof_damage_amount, rpfvl, ppfvl, NULL
FROM registrations ANTI JOIN latest USING (id)
