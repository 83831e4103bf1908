WITH incomes AS (
    SELECT
        damaged_state_abbreviation AS state,
        gross_income,
        CASE WHEN gross_income > 0 THEN gross_income::DOUBLE END AS reported
    FROM registrations
),
with_medians AS (
    SELECT *, median(reported) OVER (PARTITION BY state) AS of_state, median(reported) OVER () AS of_all
    FROM incomes
)
SELECT
    state,
    count(reported) AS reported_rows,
    count(*) - count(gross_income) AS missing_rows,
    max(of_state) AS state_median,
    max(of_all) AS overall_median,
    avg(abs(reported - of_state)) AS state_error,
    avg(abs(reported - of_all)) AS overall_error
FROM with_medians
WHERE state IS NOT NULL
GROUP BY state
