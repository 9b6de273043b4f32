-- Seven monthly polls. After each, the watermark is the greatest load time visible by then.
WITH polls AS (
    SELECT
        make_timestamp(2026, month, 1, 0, 0, 0) AT TIME ZONE 'UTC' AS run_at,
        TIMESTAMPTZ '1900-01-01 00:00:00+00' AS initial
    FROM range(2, 9) AS months (month)
),
reached AS (
    SELECT
        run_at,
        count(row_id) AS rows_seen,
        greatest(max(load_ts), initial) AS watermark_after,
        lag(greatest(max(load_ts), initial), 1, initial) OVER (ORDER BY run_at) AS watermark_before
    FROM polls LEFT JOIN meter_profile ON visible_ts <= run_at
    GROUP BY run_at, initial
)
SELECT
    run_at,
    watermark_before,
    watermark_after,
    count(row_id) AS rows_loaded,
    (rows_seen - sum(count(row_id)) OVER (ORDER BY run_at))::BIGINT AS rows_missed
FROM reached LEFT JOIN meter_profile ON visible_ts <= run_at AND load_ts > watermark_before
GROUP BY run_at, watermark_before, watermark_after, rows_seen
