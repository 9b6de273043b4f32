-- How a policy of three retries ends each page request.
WITH attempts AS (
    SELECT
        *,
        row_number() OVER (page ORDER BY fetched_at, response_id) AS attempt,
        count(*) OVER page AS logged
    FROM api_responses
    WINDOW page AS (PARTITION BY request_id, request_url)
)
SELECT
    request_id,
    request_url,
    CASE
        WHEN status_code BETWEEN 200 AND 399 THEN 'success'
        WHEN status_code IN (400, 401, 403, 404) THEN 'refused'
        WHEN attempt = 4 THEN 'exhausted'
        WHEN attempt = logged THEN 'unfinished'
    END AS outcome,
    attempt::INTEGER AS attempts_used,
    status_code AS final_status,
    (logged - attempt)::INTEGER AS surplus_attempts,
    [0, 1, 3, 7][attempt] AS backoff_seconds
FROM attempts
WHERE outcome IS NOT NULL
QUALIFY attempt = min(attempt) OVER (PARTITION BY request_id, request_url)
