-- The runs at whose start an earlier run of their object was still active.
WITH runs AS (
    SELECT
        object_id,
        run_id,
        min(event_at) FILTER (event_type = 'RUNNING') AS started_at,
        least(
            min(event_at) FILTER (event_type IN ('SUCCESS', 'FAILED')),
            started_at + INTERVAL 60 MINUTES
        ) AS active_until
    FROM run_log
    GROUP BY object_id, run_id
    HAVING started_at IS NOT NULL
)
SELECT
    later.object_id,
    later.run_id,
    later.started_at,
    count(*) AS active_runs,
    first(earlier.run_id ORDER BY earlier.started_at, earlier.run_id) AS blocking_run_id
FROM runs AS later
JOIN runs AS earlier
    ON earlier.object_id = later.object_id
    AND (earlier.started_at, earlier.run_id) < (later.started_at, later.run_id)
    AND earlier.active_until > later.started_at
GROUP BY later.object_id, later.run_id, later.started_at
