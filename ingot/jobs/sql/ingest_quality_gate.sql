-- Every check of two gated loads, beside the outcome of its run.
WITH meters AS (
    SELECT
        'meter_points' AS object_name,
        count(*) AS total_rows,
        count(*) FILTER (meter_id IS NULL) AS primary_key_not_null,
        count(*) FILTER (copies > 1) AS primary_key_unique,
        count(*) FILTER (regexp_full_match(coalesce(sdp_nbr, ''), '[\s\pZ\v\x85]*'))
            AS sdp_nbr_populated,
        count(*) FILTER (active_flag NOT IN ('Y', 'N')) AS active_flag_valid_values,
        count(*) FILTER (is_load_data_flag NOT IN (0, 1)) AS flag_columns_valid_values,
        count(*) FILTER (physicalchannel <= 0) AS physicalchannel_positive
    FROM (SELECT *, count(meter_id) OVER (PARTITION BY meter_id) AS copies FROM meter_points)
),
customers AS (
    SELECT
        'customer_master' AS object_name,
        count(*) AS total_rows,
        count(*) FILTER (copies > 1) AS rowid_unique,
        count(*) FILTER (load_tstz IS NULL) AS load_tstz_not_null,
        count(*) FILTER (changetype NOT IN ('I', 'U', 'D')) AS changetype_valid_values
    FROM (SELECT *, count(*) OVER (PARTITION BY row_id) AS copies FROM customer_master)
),
checks AS (
    UNPIVOT (FROM meters UNION ALL BY NAME FROM customers)
    ON COLUMNS(* EXCLUDE (object_name, total_rows))
    INTO NAME check_name VALUE failed_rows
),
judged AS (
    SELECT
        *,
        check_name IN ('primary_key_not_null', 'primary_key_unique', 'rowid_unique') AS is_error,
        bool_or(is_error AND failed_rows > 0) OVER (PARTITION BY object_name) AS run_failed
    FROM checks
)
SELECT
    object_name,
    check_name,
    if(is_error, 'error', 'warning') AS severity,
    failed_rows,
    total_rows,
    failed_rows = 0 AS passed,
    if(run_failed, 'FAILED', 'SUCCESS') AS run_status,
    if(run_failed, 0, total_rows) AS rows_published
FROM judged
