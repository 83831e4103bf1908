WITH tracts AS (
    SELECT
        disaster_number,
        census_year,
        census_block_id // 10000 AS tract_id,
        count(*) AS households,
        count(*) FILTER (habitability_repairs_required = 1) AS repairs_needed,
        count(*) FILTER (destroyed = 1) AS destroyed_homes,
        repairs_needed / households AS repair_rate,
        sum(rpfvl) AS total_loss
    FROM damage_assessment JOIN locations USING (id)
    WHERE disaster_number IS NOT NULL AND census_block_id > 0
    GROUP BY disaster_number, census_year, tract_id
)
SELECT
    *,
    row_number() OVER (PARTITION BY disaster_number ORDER BY repairs_needed DESC, tract_id, census_year NULLS LAST)
        AS tract_rank
FROM tracts
