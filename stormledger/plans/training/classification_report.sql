WITH judged AS (SELECT * FROM scored_cases WHERE actual_repairs IN (0, 1) AND predicted_repairs IN (0, 1)),
classes AS (
    SELECT
        entry,
        (SELECT coalesce(avg((actual_repairs = label)::INT), 0) FROM judged WHERE predicted_repairs = label)
            AS precision_score,
        (SELECT coalesce(avg((predicted_repairs = label)::INT), 0) FROM judged WHERE actual_repairs = label)
            AS recall_score,
        (SELECT count(*) FROM judged WHERE actual_repairs = label) AS support
    FROM (VALUES (0, 'No repairs'), (1, 'Repairs required')) AS labels (label, entry)
),
scores AS (
    SELECT
        entry,
        precision_score,
        recall_score,
        coalesce(2 * precision_score * recall_score / nullif(precision_score + recall_score, 0), 0) AS f1,
        support
    FROM classes
)
SELECT * FROM scores
UNION ALL
SELECT 'accuracy', NULL, NULL, coalesce(avg((actual_repairs = predicted_repairs)::INT), 0), count(*) FROM judged
UNION ALL
SELECT 'macro avg', avg(precision_score), avg(recall_score), avg(f1), sum(support)::BIGINT FROM scores
UNION ALL
SELECT
    'weighted avg',
    coalesce(sum(precision_score * support) / nullif(sum(support), 0), 0),
    coalesce(sum(recall_score * support) / nullif(sum(support), 0), 0),
    coalesce(sum(f1 * support) / nullif(sum(support), 0), 0),
    sum(support)::BIGINT
FROM scores
