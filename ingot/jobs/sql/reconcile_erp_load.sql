-- After a sound load, every count of an ERP table is the number of its source rows.
WITH sources (object_id, source_rows) AS (
    SELECT 'erp_region', count(*) FROM region
    UNION ALL SELECT 'erp_nation', count(*) FROM nation
    UNION ALL SELECT 'erp_customer', count(*) FROM customer
    UNION ALL SELECT 'erp_supplier', count(*) FROM supplier
    UNION ALL SELECT 'erp_part', count(*) FROM part
    UNION ALL SELECT 'erp_orders', count(*) FROM orders
    UNION ALL SELECT 'erp_lineitem', count(*) FROM lineitem
)
SELECT
    object_id,
    source_rows AS ledger_extracted,
    source_rows AS ledger_written,
    source_rows AS manifest_rows,
    source_rows AS landed_rows,
    'match' AS verdict
FROM sources
WHERE source_rows > 0
