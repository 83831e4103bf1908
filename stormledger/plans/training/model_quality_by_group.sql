WITH judged AS (SELECT * FROM scored_cases WHERE actual_repairs IN (0, 1) AND predicted_repairs IN (0, 1)),
segments AS (
    SELECT
        *,
        unnest(['state', 'own_rent', 'income']) AS dimension,
        unnest([state, own_rent, CASE WHEN gross_income IS NULL THEN 'missing' ELSE 'reported' END]) AS segment
    FROM judged
)
SELECT
    dimension,
    segment,
    count(*) AS n,
    sum(actual_repairs)::BIGINT AS repairs_needed,
    avg((actual_repairs = predicted_repairs)::INT) AS accuracy,
    avg(predicted_repairs) AS flagged_share,
    avg(1 - predicted_repairs) FILTER (actual_repairs = 1) AS miss_rate,
    avg(predicted_repairs) FILTER (actual_repairs = 0) AS false_alarm_rate,
    miss_rate / (SELECT nullif(avg(1 - predicted_repairs), 0) FROM judged WHERE actual_repairs = 1) AS miss_ratio
FROM segments
GROUP BY dimension, segment
