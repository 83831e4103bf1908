WITH pairs AS (
    SELECT *, ln(1 + actual_loss) AS actual_log, exp(predicted_loss_log) - 1 AS predicted_loss
    FROM scored_cases
    WHERE actual_loss > 0 AND isfinite(actual_loss) AND isfinite(predicted_loss_log)
)
SELECT
    count(*) AS n,
    sqrt(avg((actual_log - predicted_loss_log) ** 2)) AS rmse_log,
    1 - avg((actual_log - predicted_loss_log) ** 2) / nullif(var_pop(actual_log), 0) AS r2_log,
    sqrt(avg((actual_loss - predicted_loss) ** 2)) AS rmse_usd,
    median(actual_loss) AS median_actual_usd,
    median(predicted_loss) AS median_predicted_usd
FROM pairs
