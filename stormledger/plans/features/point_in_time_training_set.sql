WITH visits AS (
    SELECT id, event_id, inspected_at, received_at, habitability_repairs_required AS target
    FROM inspection_events
    WHERE id IS NOT NULL AND inspected_at IS NOT NULL AND habitability_repairs_required IN (0, 1)
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY received_at, event_id) = 1
), examples AS (
    SELECT
        id, a.event_id AS intake_event_id, v.event_id AS inspection_event_id, inspected_at, target,
        disaster_number, damaged_state_abbreviation, damaged_zip_code, household_composition, gross_income,
        special_needs, own_rent, residence_type, home_owners_insurance, flood_insurance, primary_residence,
        v.received_at AS reported_at
    FROM intake_events a JOIN visits v USING (id)
    WHERE submitted_at IS NOT NULL AND a.received_at < inspected_at
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY submitted_at DESC, a.event_id DESC) = 1
)
SELECT e.* EXCLUDE (reported_at), count(o.id) AS area_visits, avg(o.target) AS area_repair_rate
FROM examples e
LEFT JOIN examples o
    ON o.disaster_number = e.disaster_number AND o.damaged_zip_code = e.damaged_zip_code
    AND o.id <> e.id AND o.reported_at < e.inspected_at
GROUP BY ALL
