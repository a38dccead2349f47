WITH days AS (
    SELECT
        strftime(d, '%Y%m%d') AS hd,
        strftime(d, '%Y-%m') AS file_month,
        day(last_day(d))::INT AS days_in_month,
        'https://www.sixlane.example/owpc/pc/race/index?hd=' || strftime(d, '%Y%m%d') AS url
    FROM generate_series(DATE '2023-01-01', DATE '2026-12-31', INTERVAL 1 DAY) AS t (d)
)
SELECT
    hd,
    file_month,
    days_in_month,
    url,
    count(DISTINCT page_id) AS attempts,
    CASE
        WHEN bool_or(http_status = 200 AND html IS NOT NULL) THEN 'landed'
        WHEN count(page_id) > 0 THEN 'failed'
        ELSE 'never_fetched'
    END AS status
FROM days
LEFT JOIN race_pages USING (url)
GROUP BY hd, file_month, days_in_month, url
