WITH counts AS (
    SELECT DISTINCT
        repair_probability AS threshold,
        count(*) OVER likeliest_first AS flagged,
        (sum(actual_repairs) OVER likeliest_first)::BIGINT AS true_positives,
        sum(actual_repairs) OVER () AS ones,
        sum(1 - actual_repairs) OVER () AS zeros
    FROM scored_cases
    WHERE isfinite(repair_probability) AND actual_repairs IN (0, 1)
    WINDOW likeliest_first AS (ORDER BY repair_probability DESC)
),
curve AS (
    SELECT
        threshold,
        flagged,
        true_positives,
        true_positives / flagged AS precision_score,
        coalesce(true_positives / nullif(ones, 0), 0) AS recall_score,
        coalesce((flagged - true_positives) / nullif(zeros, 0), 0) AS false_positive_rate,
        2 * true_positives / (flagged + ones) AS f1
    FROM counts
)
SELECT *, row_number() OVER (ORDER BY f1 DESC, threshold DESC) = 1 AS is_best
FROM curve
