WITH incomes AS (
    SELECT habitability_repairs_required AS repairs_required, gross_income
    FROM registrants JOIN damage_assessment USING (id)
    WHERE gross_income > 0 AND gross_income < 200000 AND gross_income_imputed = 0 AND repairs_required IN (0, 1)
),
ranges AS (
    SELECT
        repairs_required,
        count(*) AS homes,
        CASE WHEN min(gross_income) = max(gross_income) THEN 0.5 ELSE 0 END AS margin,
        min(gross_income) - margin AS lo,
        max(gross_income) + margin AS hi,
        (hi - lo) / 60 AS width
    FROM incomes
    GROUP BY repairs_required
),
bins AS (
    SELECT *, lo + bin * width AS bin_start, CASE WHEN bin = 59 THEN hi ELSE lo + (bin + 1) * width END AS bin_end
    FROM (SELECT *, unnest(range(60)) AS bin FROM ranges)
)
SELECT bins.repairs_required, bin, bin_start, bin_end, count(gross_income) AS n, n / (homes * width) AS density
FROM bins
LEFT JOIN incomes
    ON incomes.repairs_required = bins.repairs_required
    AND gross_income >= bin_start AND (gross_income < bin_end OR bin = 59)
GROUP BY bins.repairs_required, bin, bin_start, bin_end, homes, width
