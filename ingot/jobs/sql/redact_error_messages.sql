-- The messages of failed runs without unquoted secrets and database URL passwords.
WITH failures AS (
    SELECT DISTINCT
        event_id,
        error_message,
        regexp_replace(
            error_message,
            '((?:pwd|password|passwd|secret|token)[\s\pZ\v\x85]*=[\s\pZ\v\x85]*)'
            || '[^\s\pZ\v\x85;"'']+',
            '\1***REDACTED***',
            'gi'
        ) AS without_assignments,
        regexp_replace(
            without_assignments,
            '((?:postgresql|postgres|mssql)://[^:/\s\pZ\v\x85]+:)[^@\s\pZ\v\x85]+@',
            '\1***REDACTED***@',
            'gi'
        ) AS redacted
    FROM run_log
    WHERE event_type = 'FAILED'
)
SELECT
    event_id,
    left(redacted, 2000) AS redacted_message,
    redacted IS DISTINCT FROM error_message AS was_redacted,
    coalesce(length(redacted) > 2000, false) AS was_cut
FROM failures
