-- uses: pending_races
WITH races AS (
    SELECT collector_id, file_month, list, race_id, [0, min(pos)] AS place
    FROM checkpoint_items
    WHERE race_id IS NOT NULL
    GROUP BY collector_id, file_month, list, race_id
    UNION ALL
    SELECT collector_id, file_month, if(batch_no = 1, 'added', 'left'), race_id, [1, queue_no]
    FROM pending_races
)
SELECT
    collector_id,
    file_month,
    count(*) FILTER (list IN ('done', 'added')) AS done_count,
    count(*) FILTER (list = 'listed') AS listed_count,
    count(*) FILTER (list = 'added') AS added,
    last(race_id ORDER BY place) FILTER (list IN ('done', 'added')) AS last_done,
    listed_count > 0 AND count(*) FILTER (list = 'left') = 0 AS complete
FROM current_saves
LEFT JOIN races USING (collector_id, file_month)
GROUP BY collector_id, file_month
