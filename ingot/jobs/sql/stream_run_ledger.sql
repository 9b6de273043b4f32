-- Each object's run counts, last event and watermark once all events have arrived.
WITH last_events AS (
    SELECT DISTINCT ON (object_id, run_id) *
    FROM run_log
    WHERE event_type IN ('RUNNING', 'SUCCESS', 'FAILED')
    ORDER BY event_at DESC, event_id DESC
),
watermarks AS (
    SELECT DISTINCT ON (object_id) object_id, watermark_value
    FROM run_log
    SEMI JOIN (FROM last_events WHERE event_type = 'SUCCESS') USING (object_id, run_id)
    WHERE event_type = 'WATERMARK' AND watermark_value != ''
    ORDER BY event_at DESC, event_id DESC
)
SELECT DISTINCT ON (object_id)
    object_id,
    count(*) OVER (PARTITION BY object_id) AS runs,
    count(*) FILTER (event_type = 'FAILED') OVER (PARTITION BY object_id) AS failed_runs,
    run_id AS last_run_id,
    event_type AS last_status,
    event_at AS last_event_at,
    watermarks.watermark_value
FROM last_events LEFT JOIN watermarks USING (object_id)
ORDER BY event_at DESC, event_id DESC
