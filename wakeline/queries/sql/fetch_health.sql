SELECT
    collector_id,
    to_timestamp(floor(epoch(fetched_at) / 3600) * 3600) AS hour_start,
    count(*) AS attempts,
    count(*) FILTER (http_status = 200) AS ok,
    count(*) FILTER (http_status = 404) AS not_found,
    count(*) FILTER (http_status IN (429, 503)) AS throttled,
    count(*) FILTER (coalesce(http_status, 0) NOT IN (200, 404, 429, 503)) AS failed
FROM (SELECT DISTINCT * FROM race_pages WHERE collector_id IS NOT NULL)
GROUP BY ALL
