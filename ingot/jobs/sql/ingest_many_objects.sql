-- The outcome of each ERP definition's run.
WITH started (object_id, source_rows) AS (
    SELECT 'erp_region', count(*) FROM region
    UNION ALL SELECT 'erp_nation', count(*) FROM nation
    UNION ALL SELECT 'erp_customer', count(*) FROM customer
    UNION ALL SELECT 'erp_supplier', count(*) FROM supplier
    UNION ALL SELECT 'erp_part', count(*) FROM part
    UNION ALL SELECT 'erp_orders', count(*) FROM orders
    UNION ALL SELECT 'erp_lineitem', count(*) FROM lineitem
    UNION ALL VALUES ('erp_absent', 0), ('erp_empty', 0)
)
SELECT
    object_id,
    if(source_rows > 0, 'SUCCESS', 'FAILED') AS status,
    source_rows AS rows_written,
    source_rows > 0 AS has_manifest,
    status AS ledger_status
FROM started
UNION ALL VALUES
    ('erp_disabled', 'SKIPPED', 0, false, NULL),
    ('erp_protected', 'REJECTED', 0, false, NULL)
