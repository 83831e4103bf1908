SELECT
    target,
    n,
    round(1000 * n / sum(n) OVER ()) / 10 AS pct,
    sum(n) OVER () / (count(*) OVER () * n) AS balanced_weight,
    row_number() OVER (ORDER BY n DESC, target) = 1 AS is_majority,
    max(n) OVER () / sum(n) OVER () AS majority_accuracy
FROM (SELECT target, count(*) AS n FROM ml_features WHERE target IS NOT NULL GROUP BY target)
