SELECT
    case_id,
    disaster_number,
    row_number() OVER (
        PARTITION BY disaster_number
        ORDER BY repair_probability DESC, nullif(predicted_loss_log, 'NaN') DESC NULLS LAST, case_id
    ) AS priority,
    state,
    zip_code,
    repair_probability,
    predicted_loss_log
FROM scored_cases
WHERE actual_repairs IS NULL AND isfinite(repair_probability)
QUALIFY priority <= 100
