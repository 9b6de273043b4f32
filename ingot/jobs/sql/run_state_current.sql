-- Each run's status and times, and the counts of its last success.
WITH last_events AS (
    SELECT DISTINCT ON (object_id, run_id) *
    FROM run_log
    WHERE event_type IN ('RUNNING', 'SUCCESS', 'FAILED')
    ORDER BY event_at DESC, event_id DESC
),
starts AS (
    SELECT object_id, run_id, min(event_at) AS started_at
    FROM run_log
    WHERE event_type = 'RUNNING'
    GROUP BY object_id, run_id
),
successes AS (
    SELECT DISTINCT ON (object_id, run_id) *
    FROM run_log
    WHERE event_type = 'SUCCESS'
    ORDER BY event_at DESC, event_id DESC
)
SELECT
    object_id,
    run_id,
    last_events.event_type AS status,
    started_at,
    if(status = 'RUNNING', NULL, last_events.event_at) AS ended_at,
    successes.rows_extracted,
    successes.rows_written,
    successes.target_path
FROM last_events
LEFT JOIN starts USING (object_id, run_id)
LEFT JOIN successes USING (object_id, run_id)
