-- Every meter reading once, marked if it became visible over a day after it was loaded.
SELECT DISTINCT
    row_id, p_mtrid, p_mtrchn::BIGINT AS p_mtrchn, p_dtm, p_value, load_ts,
    visible_ts > load_ts + INTERVAL 1440 MINUTES AS arrived_late
FROM meter_profile
