-- The newest version of each customer, unless it is a deletion.
SELECT customerid, row_id, accountnum, logchannels::BIGINT AS logchannels, load_tstz
FROM customer_master
WHERE NOT regexp_full_match(customerid, '[\s\pZ\v\x85]*') AND load_tstz IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY customerid ORDER BY load_tstz DESC, row_id DESC) = 1
    AND changetype IS DISTINCT FROM 'D'
