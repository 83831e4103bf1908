WITH counts AS (
    SELECT grain, area, count(*) AS n
    FROM (
        SELECT 'state' AS grain, damaged_state_abbreviation AS area FROM registrations
        UNION ALL SELECT 'zip', damaged_zip_code FROM registrations
    )
    WHERE area IS NOT NULL
    GROUP BY grain, area
)
SELECT
    *,
    row_number() OVER largest_first AS area_rank,
    n / sum(n) OVER (PARTITION BY grain) AS area_share,
    sum(n) OVER largest_first / sum(n) OVER (PARTITION BY grain) AS cumulative_share
FROM counts
WINDOW largest_first AS (PARTITION BY grain ORDER BY n DESC, area)
