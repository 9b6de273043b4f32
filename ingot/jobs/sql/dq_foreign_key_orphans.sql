-- The meters and customers that are referred to, but have no row of their own.
WITH orphans (check_name, orphan_value, row_id) AS (
    SELECT 'p_mtrid_fk_check', p_mtrid, row_id
    FROM meter_profile ANTI JOIN meter_points ON p_mtrid = meter_id
    UNION ALL
    SELECT 'customer_id_fk_check', customerid, row_id
    FROM meter_points ANTI JOIN customer_master USING (customerid)
)
SELECT check_name, orphan_value, count(*) AS orphan_rows, min(row_id) AS first_row_id
FROM orphans
WHERE orphan_value IS NOT NULL
GROUP BY check_name, orphan_value
