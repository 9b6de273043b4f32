-- The offending meter readings per declared check.
WITH readings AS (
    SELECT
        *,
        p_mtrid IS NULL OR p_mtrchn IS NULL OR p_dtm IS NULL OR billing_period_dt IS NULL
            AS key_has_null,
        count(*) OVER (PARTITION BY p_mtrid, p_mtrchn, p_dtm, billing_period_dt) AS key_copies,
        count(*) OVER (PARTITION BY row_id) AS row_copies
    FROM meter_profile
),
counts AS (
    SELECT
        count(*) AS total_rows,
        (count(*) = 0)::BIGINT AS row_count_gt_zero,
        count(*) FILTER (key_has_null) AS composite_pk_not_null,
        count(*) FILTER (NOT key_has_null AND key_copies > 1) AS composite_pk_unique,
        count(*) FILTER (row_copies > 1) AS rowid_unique,
        count(*) FILTER (load_ts IS NULL) AS load_ts_not_null,
        count(*) FILTER (etl_batch_nbr IS NULL) AS etl_batch_nbr_not_null,
        count(*) FILTER (load_ts > TIMESTAMPTZ '2026-07-01 00:00:00+00') AS no_future_load_ts,
        count(*) FILTER (changetype NOT IN ('I', 'U', 'D')) AS changetype_valid_values,
        count(*) FILTER (p_mtrchn <= 0) AS p_mtrchn_positive,
        count(*) FILTER (
            NOT regexp_full_match(p_dtm, '\d{12}') OR p_dtm LIKE '0000%'
            OR (p_dtm IS NOT NULL AND try_strptime(p_dtm, '%Y%m%d%H%M') IS NULL)
        ) AS p_dtm_format_check,
        count(p_mtrid) FILTER (
            p_mtrid NOT IN (SELECT meter_id FROM meter_points WHERE meter_id IS NOT NULL)
        ) AS p_mtrid_fk_check
    FROM readings
)
SELECT check_name, failed_rows, total_rows, failed_rows = 0 AS passed
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE total_rows) INTO NAME check_name VALUE failed_rows)
