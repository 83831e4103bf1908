WITH pairs AS (
    SELECT case_id, actual_loss, exp(predicted_loss_log) - 1 AS predicted_loss
    FROM scored_cases
    WHERE actual_loss > 0 AND isfinite(actual_loss) AND isfinite(predicted_loss_log)
)
SELECT *, max(greatest(actual_loss, predicted_loss)) OVER () AS diagonal_end
FROM pairs
WHERE actual_loss < 50000 AND predicted_loss < 50000
