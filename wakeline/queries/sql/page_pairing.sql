-- uses: page_routes
WITH seen AS (
    SELECT
        race_id,
        min(fetched_at) FILTER (kind = 'racelist') AS card_at,
        min(fetched_at) FILTER (kind = 'raceresult') AS result_at
    FROM race_pages
    JOIN page_routes USING (url)
    WHERE http_status = 200 AND html IS NOT NULL AND race_id IS NOT NULL
    GROUP BY race_id
)
SELECT
    race_id,
    if(card_at IS NULL, 'result_only', if(result_at IS NULL, 'card_only', 'paired')) AS status,
    card_at,
    result_at,
    (epoch_us(result_at) - epoch_us(card_at)) / 1e6 AS wait_seconds
FROM seen
