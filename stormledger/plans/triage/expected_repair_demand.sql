WITH cases AS (
    SELECT *, CASE WHEN repair_probability BETWEEN 0 AND 1 THEN least(floor(10 * repair_probability), 9) END AS band
    FROM scored_cases
),
verified AS (
    SELECT * FROM cases WHERE actual_repairs IN (0, 1) AND isfinite(actual_loss)
),
bands AS (
    SELECT band, avg(actual_repairs) AS repairs, avg(actual_loss) AS loss FROM verified GROUP BY band
)
SELECT
    disaster_number,
    state,
    count(*) AS waiting,
    sum(coalesce(repairs, (SELECT avg(actual_repairs) FROM verified))) AS expected_repairs,
    sum(coalesce(loss, (SELECT avg(actual_loss) FROM verified))) AS expected_loss
FROM cases LEFT JOIN bands ON cases.band IS NOT DISTINCT FROM bands.band
WHERE actual_repairs IS NULL
GROUP BY disaster_number, state
