SELECT
    applications.event_id AS intake_event_id,
    visits.event_id AS inspection_event_id,
    applications.id,
    submitted_at,
    inspected_at,
    habitability_repairs_required
FROM (SELECT DISTINCT * FROM intake_events) AS applications
LEFT JOIN (SELECT DISTINCT * FROM inspection_events) AS visits
    ON visits.id = applications.id AND inspected_at BETWEEN submitted_at AND submitted_at + INTERVAL 720 HOUR
WHERE applications.id IS NOT NULL AND submitted_at IS NOT NULL
