WITH cells AS (
    SELECT actual_repairs::BIGINT AS actual_repairs, predicted_repairs::BIGINT AS predicted_repairs, count(case_id) AS n
    FROM (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) AS grid (actual_repairs, predicted_repairs)
    LEFT JOIN scored_cases USING (actual_repairs, predicted_repairs)
    GROUP BY ALL
)
SELECT *, coalesce(n / nullif(sum(n) OVER (PARTITION BY actual_repairs), 0), 0) AS share_of_actual
FROM cells
