-- Every service delivery point in its landed types, with the run's metadata.
SELECT
    * REPLACE (
        physicalchannel::BIGINT AS physicalchannel,
        multiplier::DOUBLE AS multiplier,
        is_load_data_flag::BIGINT AS is_load_data_flag
    ),
    'run-0001' AS _ingest_run_id,
    '2026-07-01T00:00:00+00:00' AS _ingest_timestamp_utc,
    'metering' AS _source_system,
    'database' AS _source_type,
    'meter_points' AS _source_object,
    'full' AS _load_strategy
FROM meter_points
