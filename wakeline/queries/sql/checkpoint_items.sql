-- uses: current_saves
WITH lists AS (
    SELECT *, 'done' AS list, json_extract(body, '$.done_items[*]') AS items FROM current_saves
    UNION ALL
    SELECT *, 'listed', json_extract(body, '$.all_races[*]') FROM current_saves
),
items AS (
    SELECT collector_id, file_month, list, unnest(items) AS item, generate_subscripts(items, 1) AS pos
    FROM lists
)
SELECT
    collector_id,
    file_month,
    list,
    pos,
    CASE
        WHEN regexp_full_match(item::VARCHAR, '\["\d{2}","\d{8}","\d{1,9}"\]')
        THEN (item ->> 1) || (item ->> 0) || printf('%02d', try_cast(item ->> 2 AS INT))
    END AS race_id
FROM items
