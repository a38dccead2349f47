-- uses: page_routes
SELECT
    make_timestamp(epoch_us(fetched_at))::DATE AS fetch_date,
    kind,
    count(*) AS attempts,
    count(DISTINCT url) AS urls,
    count(*) FILTER (http_status = 200) AS ok,
    count(*) FILTER (http_status = 404) AS not_found,
    count(*) FILTER (http_status IN (429, 503)) AS throttled,
    count(*) FILTER (http_status IS NULL) AS no_answer,
    count(*) FILTER (http_status NOT IN (200, 404, 429, 503)) AS other_errors,
    count(*) FILTER (attempt > 1) AS retries,
    count(*) FILTER (attempt >= 4 AND coalesce(http_status, 0) NOT IN (200, 404)) AS gave_up
FROM (SELECT DISTINCT * FROM race_pages)
JOIN page_routes USING (url)
GROUP BY ALL
