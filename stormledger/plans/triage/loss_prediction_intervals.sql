WITH margins AS (
    SELECT disaster_number, abs(ln(1 + actual_loss) - predicted_loss_log) AS margin
    FROM scored_cases
    WHERE actual_loss > 0 AND isfinite(actual_loss) AND isfinite(predicted_loss_log)
    QUALIFY row_number() OVER (PARTITION BY disaster_number ORDER BY margin)
        = ceil((count(*) OVER (PARTITION BY disaster_number) + 1) * 9 / 10)
)
SELECT
    case_id,
    cases.disaster_number,
    exp(predicted_loss_log) - 1 AS predicted_loss,
    CASE WHEN margin IS NOT NULL THEN greatest(exp(predicted_loss_log - margin) - 1, 0) END AS least_loss,
    exp(predicted_loss_log + margin) - 1 AS greatest_loss
FROM scored_cases AS cases LEFT JOIN margins ON cases.disaster_number IS NOT DISTINCT FROM margins.disaster_number
WHERE actual_repairs IS NULL AND isfinite(predicted_loss_log)
