-- The faulty meter readings per UTC day of arrival.
WITH tested AS (
    SELECT
        (visible_ts AT TIME ZONE 'UTC')::DATE AS arrival_date,
        p_mtrid IS NULL OR p_mtrchn IS NULL OR p_dtm IS NULL OR billing_period_dt IS NULL
            AS null_key,
        load_ts IS NULL AS null_load_ts,
        load_ts > visible_ts AS future,
        changetype NOT IN ('I', 'U', 'D') AS bad_changetype
    FROM meter_profile
)
SELECT
    arrival_date,
    count(*) AS total_rows,
    count(*) FILTER (null_key) AS null_key_rows,
    count(*) FILTER (null_load_ts) AS null_load_ts_rows,
    count(*) FILTER (future) AS future_rows,
    count(*) FILTER (bad_changetype) AS bad_changetype_rows,
    count(*) FILTER (null_key OR null_load_ts OR future OR bad_changetype) AS failing_rows
FROM tested
GROUP BY arrival_date
