WITH binned AS (
    SELECT *, least(floor(10 * repair_probability), 9)::BIGINT AS bin
    FROM scored_cases
    WHERE repair_probability BETWEEN 0 AND 1 AND actual_repairs IN (0, 1)
)
SELECT
    bin,
    count(case_id) AS n,
    avg(repair_probability) AS mean_probability,
    avg(actual_repairs) AS observed_rate,
    avg((repair_probability - actual_repairs) ** 2) AS brier_score
FROM range(10) AS bins (bin) LEFT JOIN binned USING (bin)
GROUP BY bin
