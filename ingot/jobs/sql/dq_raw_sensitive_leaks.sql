-- The values of masked customer columns that the same row's remarks repeat.
WITH sensitive AS (
    SELECT *, regexp_replace(raw, '^[\s\pZ\v\x85]+|[\s\pZ\v\x85]+$', '', 'g') AS trimmed
    FROM (
        UNPIVOT customer_master
        ON cust_name, addr1, contact, phone, accountnum, tax_id, card_number
        INTO NAME column_name VALUE raw
    )
)
SELECT row_id, column_name, customerid, instr(remarks, trimmed)::INTEGER AS first_position
FROM sensitive
WHERE length(trimmed) >= 6 AND contains(remarks, trimmed)
