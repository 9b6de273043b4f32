-- The newest row of each reading's key, unless it is a deletion.
SELECT
    p_mtrid, p_mtrchn::BIGINT AS p_mtrchn, p_dtm, billing_period_dt, row_id, p_value, load_ts,
    count(DISTINCT row_id) OVER reading AS versions
FROM meter_profile
WHERE COLUMNS(['p_mtrid', 'p_mtrchn', 'p_dtm', 'billing_period_dt']) IS NOT NULL
WINDOW reading AS (PARTITION BY p_mtrid, p_mtrchn, p_dtm, billing_period_dt)
QUALIFY row_number() OVER (reading ORDER BY load_ts DESC NULLS LAST, row_id DESC) = 1
    AND changetype IS DISTINCT FROM 'D'
