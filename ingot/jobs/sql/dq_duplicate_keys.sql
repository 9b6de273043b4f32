-- The repeated keys of the meter readings, and why each repeats.
SELECT
    p_mtrid, p_mtrchn::BIGINT AS p_mtrchn, p_dtm, billing_period_dt,
    count(*) AS row_count,
    count(DISTINCT row_id) AS distinct_row_ids,
    count(DISTINCT [p_value]) AS distinct_values,
    min(load_ts) AS first_load_ts,
    max(load_ts) AS last_load_ts,
    CASE
        WHEN distinct_row_ids = 1 THEN 'redelivered'
        WHEN distinct_values > 1 THEN 'conflicting'
        ELSE 'same_value'
    END AS kind
FROM meter_profile
WHERE COLUMNS(['p_mtrid', 'p_mtrchn', 'p_dtm', 'billing_period_dt']) IS NOT NULL
GROUP BY p_mtrid, p_mtrchn, p_dtm, billing_period_dt
HAVING count(*) > 1
