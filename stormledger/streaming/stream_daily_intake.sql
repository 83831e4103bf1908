SELECT
    make_timestamp(epoch_us(submitted_at))::DATE AS submitted_date,
    damaged_state_abbreviation AS state,
    count(*) AS messages,
    count(*) FILTER (gross_income IS NULL) AS income_missing,
    count(*) FILTER (received_at > submitted_at + INTERVAL 24 HOUR) AS late_messages
FROM (SELECT DISTINCT * FROM intake_events)
WHERE submitted_at IS NOT NULL
GROUP BY submitted_date, state
