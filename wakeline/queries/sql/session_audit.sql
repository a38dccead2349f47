WITH fetches AS (
    SELECT
        collector_id,
        fetched_at,
        url <> 'https://www.sixlane.example/' AND attempt = 1 AS is_request,
        count(*) FILTER (url = 'https://www.sixlane.example/') OVER in_order AS session_no,
        (epoch_us(fetched_at) - epoch_us(lag(fetched_at) OVER in_order)) / 1e6 AS waited
    FROM (SELECT DISTINCT * FROM race_pages WHERE collector_id IS NOT NULL)
    WINDOW in_order AS (PARTITION BY collector_id ORDER BY fetched_at, page_id)
)
SELECT
    collector_id,
    session_no,
    min(fetched_at) AS opened_at,
    count(*) FILTER (is_request) AS requests,
    count(*) FILTER (is_request AND waited < 0.8) AS too_soon,
    min(waited) FILTER (is_request) AS shortest_wait_seconds,
    requests > 80 AS overlong
FROM fetches
GROUP BY collector_id, session_no
