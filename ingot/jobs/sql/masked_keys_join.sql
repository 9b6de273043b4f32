-- Readings per customer, joined on the raw keys and hashed afterwards.
WITH owners AS (
    SELECT meter_id, customerid
    FROM meter_points
    QUALIFY row_id = max(row_id) OVER (PARTITION BY meter_id)
)
SELECT
    sha256(customerid) AS customer_hash,
    count(DISTINCT meter_id) AS meters,
    count(*) AS readings,
    max(load_ts) AS last_load_ts
FROM meter_profile JOIN owners ON p_mtrid = meter_id
WHERE customerid IS NOT NULL
GROUP BY customerid
