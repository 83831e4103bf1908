WITH latest AS (
    SELECT *
    FROM inspection_events
    WHERE id IS NOT NULL AND damaged_state_abbreviation IS NOT NULL AND habitability_repairs_required IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY inspected_at DESC NULLS LAST, event_id DESC) = 1
)
SELECT
    damaged_state_abbreviation AS state,
    count(*) AS total,
    sum(habitability_repairs_required)::BIGINT AS repairs_needed,
    round(1000 * repairs_needed / total) / 10 AS repair_rate_pct,
    total >= 1000 AND repair_rate_pct > 40 AS is_high
FROM latest
GROUP BY state
