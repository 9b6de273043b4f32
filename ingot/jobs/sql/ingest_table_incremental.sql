-- The readings beyond the stored watermark, and the watermark that they lead to.
SELECT
    row_id, p_mtrid, p_mtrchn::BIGINT AS p_mtrchn, p_dtm, billing_period_dt, p_value, changetype,
    load_ts,
    'run-0001' AS _ingest_run_id,
    max(load_ts) OVER () AS committed_watermark
FROM meter_profile
WHERE load_ts > TIMESTAMPTZ '2026-04-01 00:00:00+00'
