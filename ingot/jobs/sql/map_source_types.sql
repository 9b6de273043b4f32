-- The declared type of every source column, by the rules of its database.
WITH named AS (
    SELECT
        row_id,
        lower(type_name) AS name,
        replace(lower(db_type), ' ', '_') AS kind,
        CASE
            WHEN kind IN ('sql_server', 'mssql') THEN 'sql_server'
            WHEN kind IN ('postgresql', 'postgres') THEN 'postgresql'
            WHEN kind IN ('sqlite', 'sqlite3') THEN 'sqlite'
            ELSE 'other'
        END AS dialect
    FROM source_columns
)
SELECT
    row_id,
    dialect,
    CASE
        WHEN dialect = 'other' THEN NULL
        WHEN contains(name, 'bigint') THEN 'bigint'
        WHEN dialect != 'postgresql' AND contains(name, 'int') THEN 'integer'
        WHEN dialect = 'postgresql' AND regexp_matches(name, 'integer|smallint|serial')
            THEN 'integer'
        WHEN dialect = 'sqlite' AND regexp_matches(name, 'real|double|float') THEN 'float'
        WHEN regexp_matches(name, 'decimal|numeric') THEN 'decimal'
        WHEN dialect != 'sqlite' AND contains(name, 'money') THEN 'decimal'
        WHEN regexp_matches(name, 'real|double|float') THEN 'float'
        WHEN contains(name, 'bool') THEN 'boolean'
        WHEN dialect = 'sql_server' AND contains(name, 'bit') THEN 'boolean'
        WHEN contains(name, 'timestamp') THEN 'timestamp'
        WHEN dialect != 'postgresql' AND contains(name, 'datetime') THEN 'timestamp'
        WHEN dialect = 'postgresql' AND regexp_matches(name, 'time with(out)? time zone')
            THEN 'timestamp'
        WHEN regexp_matches(name, '\bdate\b') THEN 'date'
        ELSE 'string'
    END AS mapped_type
FROM named
