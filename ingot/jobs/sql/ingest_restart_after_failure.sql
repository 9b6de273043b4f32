-- Three incremental runs, of which the second fails and so leaves its rows to the third.
WITH first_run AS (
    SELECT
        TIMESTAMPTZ '1900-01-01 00:00:00+00' AS watermark_before,
        coalesce(max(load_ts), watermark_before) AS watermark_after,
        count(*) AS committed_rows,
        count(DISTINCT row_id) AS distinct_row_ids
    FROM meter_profile
    WHERE visible_ts <= TIMESTAMPTZ '2026-03-01 00:00:00+00'
        AND load_ts > TIMESTAMPTZ '1900-01-01 00:00:00+00'
),
third_run AS (
    SELECT max(load_ts) AS reached, count(*) AS landed, count(DISTINCT row_id) AS different
    FROM meter_profile
    WHERE visible_ts <= TIMESTAMPTZ '2026-06-01 00:00:00+00'
        AND load_ts > (SELECT watermark_after FROM first_run)
)
SELECT 'run-0001' AS run_id, 'SUCCESS' AS status, * FROM first_run
UNION ALL
SELECT 'run-0002', 'FAILED', watermark_after, watermark_after, 0, 0 FROM first_run
UNION ALL
SELECT 'run-0003', 'SUCCESS', watermark_after, coalesce(reached, watermark_after), landed, different
FROM first_run POSITIONAL JOIN third_run
