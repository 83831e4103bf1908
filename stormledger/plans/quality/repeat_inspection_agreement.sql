-- The row of nulls counts for nothing, but keeps every finding in the result of an empty table.
WITH visits AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY id ORDER BY inspected_at NULLS FIRST, event_id) AS visit_no,
        count(*) OVER (PARTITION BY id) AS visit_count
    FROM (SELECT DISTINCT * FROM inspection_events WHERE id IS NOT NULL UNION ALL BY NAME SELECT NULL AS id)
),
findings AS (
    SELECT
        column_name,
        max(finding) FILTER (visit_no = 1 AND visit_count > 1) AS earlier,
        max(finding) FILTER (visit_no = visit_count) AS later
    FROM visits UNPIVOT INCLUDE NULLS (
        finding FOR column_name IN (
            habitability_repairs_required, destroyed, flood_damage, foundation_damage, roof_damage
        )
    )
    GROUP BY id, column_name
),
shares AS (
    SELECT
        column_name,
        count(*) FILTER (is_paired) AS households,
        count(*) FILTER (earlier = 0 AND later = 1) AS raised,
        count(*) FILTER (earlier = 1 AND later = 0) AS withdrawn,
        avg((earlier = later)::INT) FILTER (is_paired) AS agreement,
        avg(earlier) FILTER (is_paired) AS p,
        avg(later) FILTER (is_paired) AS q,
        p * q + (1 - p) * (1 - q) AS by_chance
    FROM (SELECT *, earlier IN (0, 1) AND later IN (0, 1) AS is_paired FROM findings)
    GROUP BY column_name
)
SELECT
    column_name, households, raised, withdrawn, agreement, (agreement - by_chance) / nullif(1 - by_chance, 0) AS kappa
FROM shares
