-- The meter readings that fail a row-level check, with the names of those checks.
WITH tested AS (
    SELECT
        row_id, p_mtrid, p_dtm,
        count(*) AS copies,
        p_mtrid IS NULL OR p_mtrchn IS NULL OR p_dtm IS NULL OR billing_period_dt IS NULL
            AS composite_pk_not_null,
        load_ts IS NULL AS load_ts_not_null,
        load_ts > TIMESTAMPTZ '2026-07-01 00:00:00+00' AS no_future_load_ts,
        changetype NOT IN ('I', 'U', 'D') AS changetype_valid_values,
        p_mtrchn <= 0 AS p_mtrchn_positive,
        NOT regexp_full_match(p_dtm, '\d{12}') OR p_dtm LIKE '0000%'
            OR (p_dtm IS NOT NULL AND try_strptime(p_dtm, '%Y%m%d%H%M') IS NULL)
            AS p_dtm_format_check
    FROM meter_profile
    GROUP BY ALL
)
SELECT row_id, string_agg(name, ',' ORDER BY name) AS failed_checks, copies, p_mtrid, p_dtm
FROM (UNPIVOT tested ON COLUMNS(* EXCLUDE (row_id, p_mtrid, p_dtm, copies)))
WHERE value
GROUP BY ALL
