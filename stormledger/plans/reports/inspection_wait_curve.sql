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
),
watched AS (
    SELECT *, coalesce(visited_at, max(coalesce(visited_at, submitted_at)) OVER ()) AS watched_until FROM spans
),
days AS (
    SELECT
        disaster_number,
        (epoch_us(watched_until) - epoch_us(submitted_at)) // 86400000000 AS wait_day,
        count(visited_at) AS visited,
        sum(count(*)) OVER (PARTITION BY disaster_number ORDER BY wait_day DESC)::BIGINT AS waiting
    FROM watched
    GROUP BY disaster_number, wait_day
)
SELECT
    disaster_number,
    wait_day,
    waiting,
    visited,
    product(1 - visited / waiting) OVER (PARTITION BY disaster_number ORDER BY wait_day) AS share_left_waiting
FROM days
