WITH ordered AS (
    SELECT
        page_id,
        attempt,
        lag(attempt) OVER request AS tried,
        lag(http_status) OVER request AS answer,
        lag(failure) OVER request AS cause,
        (epoch_us(fetched_at) - epoch_us(lag(fetched_at) OVER request)) / 1e6 AS waited_seconds
    FROM (SELECT DISTINCT * FROM race_pages WHERE collector_id IS NOT NULL)
    WINDOW request AS (PARTITION BY collector_id, url ORDER BY fetched_at, page_id)
)
SELECT
    page_id,
    attempt,
    waited_seconds,
    CASE
        WHEN answer IN (429, 503) THEN [15, 30, 60][tried]
        WHEN cause = 'connection' THEN 15 * tried
        ELSE 15
    END AS required_seconds,
    waited_seconds < required_seconds AS too_soon
FROM ordered
WHERE tried IN (1, 2, 3) AND attempt = tried + 1 AND coalesce(answer, 0) NOT IN (200, 404)
