-- Each feed's calls per day, held against 60 requests per minute.
WITH calls AS (
    SELECT
        feed,
        status_code,
        fetched_at AT TIME ZONE 'UTC' AS called_at,
        epoch_us(fetched_at) - lag(epoch_us(fetched_at))
            OVER (PARTITION BY feed, request_id ORDER BY fetched_at, response_id) AS gap,
        count(*) OVER (PARTITION BY feed, date_trunc('minute', called_at)) AS in_minute
    FROM api_responses
)
SELECT
    feed,
    called_at::DATE AS fetch_date,
    count(*) AS calls,
    count(*) FILTER (status_code = 429) AS throttled_calls,
    count(*) FILTER (gap < 1000000) AS too_early_calls,
    max(in_minute) AS peak_per_minute,
    max(in_minute) > 60 AS over_limit
FROM calls
GROUP BY feed, fetch_date
