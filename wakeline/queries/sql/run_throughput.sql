WITH matched AS (
    SELECT
        run_id,
        (epoch_us(ended_at) - epoch_us(started_at)) / 6e7 AS length,
        count(page_id) AS fetches,
        count(html) FILTER (http_status = 200) AS good,
        count(*) FILTER (http_status IN (429, 503)) AS throttled
    FROM collector_runs AS run
    LEFT JOIN (SELECT DISTINCT * FROM race_pages) AS page
        ON page.collector_id = run.collector_id AND fetched_at BETWEEN started_at AND ended_at
    WHERE ended_at IS NOT NULL
    GROUP BY ALL
)
SELECT
    run_id,
    fetches,
    good,
    throttled,
    CASE WHEN length > 0 THEN good / length END AS good_per_minute,
    length > 310 AS over_budget
FROM matched
