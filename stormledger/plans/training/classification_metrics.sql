WITH judged AS (SELECT * FROM scored_cases WHERE actual_repairs IN (0, 1) AND predicted_repairs IN (0, 1)),
midranks AS (
    SELECT
        actual_repairs,
        rank() OVER (ORDER BY repair_probability) + (count(*) OVER (PARTITION BY repair_probability) - 1) / 2 AS midrank
    FROM judged
    WHERE isfinite(repair_probability)
),
rank_sums AS (
    SELECT sum(actual_repairs) AS ones, sum(1 - actual_repairs) AS zeros, sum(actual_repairs * midrank) AS rank_sum
    FROM midranks
)
SELECT
    count(*) AS n,
    avg((actual_repairs = predicted_repairs)::INT) AS accuracy,
    coalesce(avg(actual_repairs) FILTER (predicted_repairs = 1), 0) AS repairs_precision,
    coalesce(avg(predicted_repairs) FILTER (actual_repairs = 1), 0) AS repairs_recall,
    coalesce(2 * repairs_precision * repairs_recall / nullif(repairs_precision + repairs_recall, 0), 0) AS repairs_f1,
    greatest(avg(actual_repairs), avg(1 - actual_repairs)) AS majority_accuracy,
    (SELECT (rank_sum - ones * (ones + 1) / 2) / nullif(ones * zeros, 0) FROM rank_sums) AS roc_area
FROM judged
