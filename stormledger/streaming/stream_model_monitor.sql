WITH periods AS (
    SELECT *, make_timestamp(epoch_us(registered_at))::DATE - unnest(range(7))::INT AS period_start
    FROM scored_cases
    WHERE registered_at IS NOT NULL AND predicted_repairs IN (0, 1)
)
SELECT
    period_start,
    count(*) AS cases,
    count(*) FILTER (predicted_repairs = 1) AS flagged,
    count(*) FILTER (actual_repairs IN (0, 1)) AS verified,
    avg((actual_repairs = predicted_repairs)::INT) FILTER (actual_repairs IN (0, 1)) AS accuracy,
    avg(predicted_repairs) FILTER (actual_repairs = 1) AS repairs_recall
FROM periods
GROUP BY period_start
