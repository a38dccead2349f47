SELECT url, page_id, fetched_at, html, count(*) OVER (PARTITION BY url) AS copies
FROM (SELECT DISTINCT * FROM race_pages WHERE http_status = 200 AND html IS NOT NULL)
QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, page_id DESC) = 1
