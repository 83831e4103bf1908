WITH applications AS (
    SELECT id, submitted_at, disaster_number
    FROM intake_events
    WHERE id IS NOT NULL AND submitted_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY submitted_at, event_id) = 1
),
spans AS (
    SELECT
        *,
        (
            SELECT min(inspected_at)
            FROM inspection_events AS visits
            WHERE visits.id = applications.id AND inspected_at >= submitted_at
        ) AS visited_at
    FROM applications
)
SELECT
    disaster_number,
    count(*) AS households,
    count(wait_days) AS visited,
    avg(wait_days) AS mean_wait_days,
    median(wait_days) AS median_wait_days,
    max(wait_days) AS max_wait_days
FROM (SELECT *, (epoch_us(visited_at) - epoch_us(submitted_at)) / 86400e6 AS wait_days FROM spans)
GROUP BY disaster_number
