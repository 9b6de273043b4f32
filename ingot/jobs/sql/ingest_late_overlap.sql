-- Two incremental runs, the second of which reads one day behind the watermark.
WITH first_run AS (
    SELECT DISTINCT row_id, p_mtrid, load_ts
    FROM meter_profile
    WHERE visible_ts <= TIMESTAMPTZ '2026-04-01 00:00:00+00'
        AND load_ts > TIMESTAMPTZ '1900-01-01 00:00:00+00'
),
watermark AS (
    SELECT coalesce(max(load_ts), TIMESTAMPTZ '1900-01-01 00:00:00+00') AS reached FROM first_run
)
SELECT *, 'run-0001' AS run_id, false AS recovered FROM first_run
UNION
SELECT row_id, p_mtrid, load_ts, 'run-0002', load_ts <= (SELECT reached FROM watermark)
FROM meter_profile ANTI JOIN first_run USING (row_id)
WHERE load_ts > (SELECT reached FROM watermark) - INTERVAL 1440 MINUTES
