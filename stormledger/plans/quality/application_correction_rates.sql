-- The row of nulls counts for nothing, but keeps every answer in the result of an empty table.
WITH messages AS (
    SELECT
        id,
        row_number() OVER (PARTITION BY id ORDER BY submitted_at NULLS FIRST, event_id) AS version_no,
        count(*) OVER (PARTITION BY id) AS versions,
        COLUMNS(* EXCLUDE (event_id, id, submitted_at, received_at))::VARCHAR
    FROM (SELECT DISTINCT * FROM intake_events WHERE id IS NOT NULL UNION ALL BY NAME SELECT NULL AS id)
),
answers AS (
    SELECT
        column_name,
        versions > 1 AS is_corrected,
        max(answer) FILTER (version_no = 1) AS earlier,
        max(answer) FILTER (version_no = versions) AS later
    FROM messages UNPIVOT INCLUDE NULLS (answer FOR column_name IN (COLUMNS(* EXCLUDE (id, version_no, versions))))
    GROUP BY id, versions, column_name
)
SELECT
    column_name,
    count(*) FILTER (is_corrected) AS households,
    count(*) FILTER (earlier IS DISTINCT FROM later) AS changed,
    count(*) FILTER (earlier IS NULL AND later IS NOT NULL) AS filled,
    count(*) FILTER (earlier IS NOT NULL AND later IS NULL) AS blanked,
    changed / nullif(households, 0) AS changed_share
FROM answers
GROUP BY column_name
