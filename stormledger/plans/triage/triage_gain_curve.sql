WITH visited AS (
    SELECT *
    FROM scored_cases
    WHERE actual_repairs IN (0, 1) AND isfinite(repair_probability) AND registered_at IS NOT NULL
),
turns AS (
    SELECT
        *,
        'risk' AS policy,
        row_number() OVER (
            ORDER BY repair_probability DESC, nullif(predicted_loss_log, 'NaN') DESC NULLS LAST, case_id
        ) AS turn
    FROM visited
    UNION ALL
    SELECT *, 'first_come', row_number() OVER (ORDER BY registered_at, case_id) FROM visited
),
steps AS (
    SELECT policy, tenth, ((SELECT count(*) FROM visited) * tenth + 9) // 10 AS visits
    FROM (SELECT policy, unnest(range(1, 11)) AS tenth FROM (VALUES ('risk'), ('first_come')) AS policies (policy))
)
SELECT
    steps.policy,
    tenth,
    visits,
    count(*) FILTER (actual_repairs = 1) AS repairs_found,
    repairs_found / (SELECT nullif(sum(actual_repairs), 0) FROM visited) AS repairs_share,
    coalesce(sum(actual_loss) FILTER (isfinite(actual_loss)), 0) AS loss_found
FROM steps LEFT JOIN turns ON turns.policy = steps.policy AND turn <= visits
GROUP BY steps.policy, tenth, visits
