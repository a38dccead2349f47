WITH parts AS (
    SELECT DISTINCT
        url,
        regexp_extract(url, '(?s)^https://www\.sixlane\.example/owpc/pc/race/(.*)', 1) AS rest
    FROM race_pages
),
routed AS (
    SELECT
        url,
        split_part(rest, '?', 1) AS kind,
        nullif(regexp_extract(rest, 'jcd=(\d+)', 1), '') AS jcd,
        regexp_extract(rest, 'hd=(\d+)', 1) AS hd,
        try_cast(regexp_extract(rest, 'rno=(\d+)', 1) AS INT) AS rno,
        try_cast(regexp_extract(rest, 'page=(\d+)', 1) AS INT) AS page
    FROM parts
    WHERE regexp_full_match(rest, 'index\?hd=\d{8}')
        OR regexp_full_match(rest, 'resultlist\?jcd=\d\d&hd=\d{8}(&page=[1-9]\d{0,8})?')
        OR regexp_full_match(rest, 'race(list|result)\?rno=[1-9]\d{0,8}&jcd=\d\d&hd=\d{8}')
)
SELECT
    parts.url,
    coalesce(kind, 'other') AS kind,
    jcd,
    hd,
    rno,
    CASE WHEN kind = 'resultlist' THEN coalesce(page, 1) END AS sheet,
    hd || jcd || printf('%02d', rno) AS race_id
FROM parts
LEFT JOIN routed ON routed.url = parts.url AND year(try_strptime(hd, '%Y%m%d')) > 0
