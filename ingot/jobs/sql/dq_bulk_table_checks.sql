-- Null keys, repeated keys and repeated rows of each bulk-loaded table.
WITH widths (table_name, column_count) AS (
    SELECT 'customer', count(*) FROM (DESCRIBE customer)
    UNION ALL SELECT 'supplier', count(*) FROM (DESCRIBE supplier)
    UNION ALL SELECT 'part', count(*) FROM (DESCRIBE part)
    UNION ALL SELECT 'orders', count(*) FROM (DESCRIBE orders)
    UNION ALL SELECT 'lineitem', count(*) FROM (DESCRIBE lineitem)
    UNION ALL SELECT 'meter_profile', count(*) FROM (DESCRIBE meter_profile)
),
different_rows (table_name, key, copies) AS (
    SELECT 'customer', first([c_custkey]), count(*) FROM customer GROUP BY customer
    UNION ALL
    SELECT 'supplier', first([s_suppkey]), count(*) FROM supplier GROUP BY supplier
    UNION ALL
    SELECT 'part', first([p_partkey]), count(*) FROM part GROUP BY part
    UNION ALL
    SELECT 'orders', first([o_orderkey]), count(*) FROM orders GROUP BY orders
    UNION ALL
    SELECT 'lineitem', first([l_orderkey, l_linenumber]), count(*) FROM lineitem GROUP BY lineitem
    UNION ALL
    SELECT 'meter_profile', first([row_id]), count(*) FROM meter_profile GROUP BY meter_profile
),
keys AS (
    SELECT table_name, list_count(key) = len(key) AS whole, sum(copies) AS copies, count(*) AS kinds
    FROM different_rows
    GROUP BY table_name, key
)
SELECT
    table_name,
    coalesce(sum(copies), 0)::BIGINT AS total_rows,
    column_count::INTEGER AS column_count,
    sum(if(NOT whole, copies, 0))::BIGINT AS null_key_rows,
    count(*) FILTER (whole AND copies > 1) AS repeated_keys,
    coalesce(sum(copies - kinds), 0)::BIGINT AS surplus_rows,
    total_rows > 0 AND null_key_rows + repeated_keys + surplus_rows = 0 AS passed
FROM widths LEFT JOIN keys USING (table_name)
GROUP BY table_name, column_count
