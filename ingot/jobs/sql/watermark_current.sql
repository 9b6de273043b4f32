-- Each object's last watermark commit that has a value and whose run stands as a success.
WITH last_events AS (
    SELECT DISTINCT ON (object_id, run_id) *
    FROM run_log
    WHERE event_type IN ('RUNNING', 'SUCCESS', 'FAILED')
    ORDER BY event_at DESC, event_id DESC
),
commits AS (
    SELECT DISTINCT
        run_log.*,
        (run_log.watermark_value != '' AND last_events.event_type = 'SUCCESS') IS TRUE AS valid
    FROM run_log LEFT JOIN last_events USING (object_id, run_id)
    WHERE run_log.event_type = 'WATERMARK'
)
SELECT DISTINCT ON (object_id)
    object_id,
    watermark_value,
    run_id,
    event_at AS committed_at,
    count(*) FILTER (valid) OVER (PARTITION BY object_id) AS valid_commits,
    count(*) FILTER (NOT valid) OVER (PARTITION BY object_id) AS ignored_commits
FROM commits
QUALIFY valid
ORDER BY event_at DESC, event_id DESC
