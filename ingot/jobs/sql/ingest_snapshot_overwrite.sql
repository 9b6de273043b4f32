-- The last snapshot of each day: the customer versions known at its time.
SELECT snapshot_date, row_id, run_id, customerid, load_tstz
FROM customer_master
JOIN (
    VALUES
        (DATE '2026-03-01', 'run-0002', TIMESTAMPTZ '2026-03-01 18:00:00+00'),
        (DATE '2026-06-01', 'run-0003', TIMESTAMPTZ '2026-06-01 06:00:00+00')
) AS snapshots (snapshot_date, run_id, taken_at)
    ON load_tstz IS NULL OR load_tstz <= taken_at
