-- uses: checkpoint_items
WITH owners AS (
    SELECT
        collector_id,
        file_month,
        count(*) AS saves,
        count(*) FILTER (save_id NOT IN (SELECT save_id FROM readable_saves)) AS unreadable
    FROM (SELECT DISTINCT * FROM checkpoint_saves)
    GROUP BY ALL
)
SELECT
    collector_id,
    file_month,
    save_id,
    saved_at,
    saves,
    unreadable,
    count(DISTINCT race_id) FILTER (list = 'done') AS done_count,
    count(DISTINCT race_id) FILTER (list = 'listed') AS listed_count,
    count(list) - count(race_id) AS bad_items
FROM owners
LEFT JOIN (SELECT *, body ->> 'saved_at' AS saved_at FROM current_saves)
    USING (collector_id, file_month)
LEFT JOIN checkpoint_items USING (collector_id, file_month)
GROUP BY ALL
