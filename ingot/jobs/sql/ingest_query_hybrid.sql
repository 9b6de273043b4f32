-- The customer versions of the batches after 999, under their declared names and types.
WITH batches AS (
    SELECT
        *,
        regexp_extract(
            cycleday, '^[\s\pZ\v\x85]*([+-]?\d+(\.\d+)?([eE][+-]?\d+)?)[\s\pZ\v\x85]*$', 1
        ) AS number_text,
        TRY_CAST(number_text AS DECIMAL(38, 19)) AS number
    FROM customer_master
    WHERE etl_batch_nbr > 999
)
SELECT
    row_id,
    customerid AS customer_id,
    if(number = trunc(number), TRY_CAST(number AS BIGINT), NULL) AS cycle_day,
    load_tstz AS loaded_at,
    NULL::VARCHAR AS region_code,
    logchannels::BIGINT AS logchannels,
    changetype,
    etl_batch_nbr,
    (max(etl_batch_nbr) OVER ())::VARCHAR AS committed_watermark
FROM batches
