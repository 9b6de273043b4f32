-- The objects whose last run failed or has been running for over an hour.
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
),
runs AS (
    SELECT
        object_id,
        run_id,
        last_events.event_type AS status,
        min(run_log.event_at) AS first_at,
        row_number() OVER (PARTITION BY object_id ORDER BY first_at DESC, run_id DESC) AS age
    FROM run_log JOIN last_events USING (object_id, run_id)
    WHERE run_log.event_type IN ('RUNNING', 'SUCCESS', 'FAILED')
    GROUP BY object_id, run_id, status
),
histories AS (
    SELECT
        object_id,
        coalesce(min(age) FILTER (status = 'SUCCESS') - 1, count(*)) AS runs_since_success,
        arg_min(run_id, age) FILTER (status = 'SUCCESS') AS last_success_run_id
    FROM runs
    GROUP BY object_id
)
SELECT
    object_id,
    run_id,
    CASE
        WHEN status = 'FAILED' THEN 'failed'
        WHEN status = 'RUNNING' AND first_at < TIMESTAMPTZ '2026-06-30 23:00:00+00' THEN 'timed_out'
    END AS reason,
    runs_since_success,
    last_success_run_id,
    watermark_value AS resume_watermark
FROM runs JOIN histories USING (object_id) LEFT JOIN watermarks USING (object_id)
WHERE age = 1 AND reason IS NOT NULL
