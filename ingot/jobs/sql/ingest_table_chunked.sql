-- The manifest of a full load of lineitem.
SELECT
    'run-0001' AS run_id,
    'erp_lineitem' AS object_id,
    'full' AS load_strategy,
    'infer' AS schema_mode,
    'streaming_chunks' AS write_mode,
    'internal' AS classification,
    'none' AS storage_encryption_mode,
    false AS masking_policy_applied,
    count(*) AS rows_extracted,
    count(*) AS rows_written,
    (SELECT count(*)::INTEGER FROM (DESCRIBE lineitem)) AS runtime_schema_columns,
    count(*) AS rows_read_back,
    'bronze/source_type=database/source_system=erp/object=lineitem/'
    || 'ingest_year=2026/ingest_month=07/ingest_day=01/run_id=run-0001' AS run_folder
FROM lineitem
