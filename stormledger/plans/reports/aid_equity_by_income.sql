WITH in_need AS (
    SELECT
        own_rent,
        1 + 5 * (rank() OVER (ORDER BY gross_income) - 1) // count(*) OVER () AS income_fifth,
        rental_assistance_amount + repair_amount + replacement_amount AS aid,
        rpfvl + ppfvl AS loss
    FROM registrants JOIN damage_assessment USING (id) JOIN assistance_outcomes USING (id)
    WHERE habitability_repairs_required = 1 AND own_rent IN ('Owner', 'Renter')
      AND gross_income_imputed = 0 AND gross_income > 0 AND (isfinite(gross_income) OR isinf(gross_income))
)
SELECT
    own_rent,
    income_fifth,
    count(*) AS households,
    avg((aid > 0)::INT) AS aided_share,
    avg(aid) AS mean_aid,
    avg(loss) AS mean_loss,
    sum(aid) / nullif(sum(loss), 0) AS aid_per_loss
FROM in_need
GROUP BY own_rent, income_fifth
