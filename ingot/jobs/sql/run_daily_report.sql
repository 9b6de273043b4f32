-- Runs and their outcomes, by the source system and UTC day of their first event.
WITH last_events AS (
    SELECT DISTINCT ON (object_id, run_id) *
    FROM run_log
    WHERE event_type IN ('RUNNING', 'SUCCESS', 'FAILED')
    ORDER BY event_at DESC, event_id DESC
),
first_events AS (
    SELECT DISTINCT ON (object_id, run_id) object_id, run_id, source_system, event_at
    FROM run_log
    WHERE event_type IN ('RUNNING', 'SUCCESS', 'FAILED')
    ORDER BY event_at, event_id
)
SELECT
    first_events.source_system,
    (first_events.event_at AT TIME ZONE 'UTC')::DATE AS run_date,
    count(*) AS runs,
    count(*) FILTER (event_type = 'SUCCESS') AS succeeded,
    count(*) FILTER (event_type = 'FAILED') AS failed,
    count(*) FILTER (event_type = 'RUNNING') AS running,
    count(DISTINCT object_id) AS objects,
    coalesce(sum(rows_written) FILTER (event_type = 'SUCCESS'), 0)::BIGINT AS rows_written
FROM first_events JOIN last_events USING (object_id, run_id)
GROUP BY ALL
