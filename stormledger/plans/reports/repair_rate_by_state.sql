WITH rates AS (
    SELECT
        damaged_state_abbreviation AS state,
        count(*) AS total,
        sum(habitability_repairs_required)::BIGINT AS repairs_needed,
        round(1000 * repairs_needed / total) / 10 AS repair_rate_pct
    FROM damage_assessment JOIN locations USING (id)
    GROUP BY state
    HAVING total >= 1000
)
SELECT
    *,
    coalesce(repair_rate_pct > 40, false) AS is_high,
    row_number() OVER (ORDER BY repair_rate_pct DESC NULLS LAST, state NULLS LAST) AS sort_order
FROM rates
