WITH applications AS (
    SELECT id, submitted_at, damaged_state_abbreviation AS state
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
moves AS (
    SELECT state, make_timestamp(epoch_us(submitted_at))::DATE AS report_date, 1 AS opening, 0 AS closing FROM spans
    UNION ALL
    SELECT state, make_timestamp(epoch_us(visited_at))::DATE, 0, 1 FROM spans WHERE visited_at IS NOT NULL
),
calendar AS (
    SELECT state, unnest(generate_series(min(report_date), max(report_date), INTERVAL 1 DAY))::DATE, 0, 0
    FROM moves
    GROUP BY state
)
SELECT
    state,
    report_date,
    sum(opening)::BIGINT AS opened,
    sum(closing)::BIGINT AS closed,
    (sum(sum(opening - closing)) OVER (PARTITION BY state ORDER BY report_date))::BIGINT AS backlog
FROM (SELECT * FROM moves UNION ALL SELECT * FROM calendar)
GROUP BY state, report_date
