SELECT
    case_id,
    state,
    zip_code,
    row_number() OVER (
        PARTITION BY state, zip_code
        ORDER BY repair_probability DESC, nullif(predicted_loss_log, 'NaN') DESC NULLS LAST, case_id
    ) AS priority,
    repair_probability,
    predicted_loss_log,
    count(*) OVER (PARTITION BY state, zip_code) AS waiting_in_area
FROM scored_cases
WHERE actual_repairs IS NULL AND isfinite(repair_probability)
QUALIFY priority <= 10
