-- The row of nulls counts for nothing, but keeps every damage type in the result of an empty table.
WITH flags AS (
    SELECT
        habitability_repairs_required AS label,
        unnest(['Flood', 'Foundation', 'Roof', 'Destroyed']) AS damage_type,
        unnest([flood_damage, foundation_damage, roof_damage, destroyed]) AS flag
    FROM (FROM damage_assessment UNION ALL BY NAME SELECT NULL AS id)
)
SELECT
    damage_type,
    round(1000 * sum(flag) FILTER (label = 0) / count(flag) FILTER (label = 0)) / 10 AS pct_no_repairs,
    round(1000 * sum(flag) FILTER (label = 1) / count(flag) FILTER (label = 1)) / 10 AS pct_repairs,
    avg(flag) FILTER (label = 1) / nullif(avg(flag) FILTER (label = 0), 0) AS rate_ratio
FROM flags
GROUP BY damage_type
