-- The five runs of each object that started last.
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
)
SELECT
    object_id,
    (row_number() OVER (PARTITION BY object_id ORDER BY started_at DESC, run_id DESC))::INTEGER
        AS recency,
    run_id,
    started_at,
    event_type AS status,
    if(status = 'RUNNING', NULL, (epoch_us(event_at) - epoch_us(started_at)) / 1000000)
        AS duration_seconds,
    if(status = 'SUCCESS', rows_written, NULL) AS rows_written
FROM starts JOIN last_events USING (object_id, run_id)
QUALIFY recency <= 5
