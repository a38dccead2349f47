-- uses: checkpoint_items
WITH queued AS (
    SELECT
        collector_id,
        file_month,
        race_id,
        row_number() OVER (PARTITION BY collector_id, file_month ORDER BY min(pos)) AS queue_no
    FROM checkpoint_items
    WHERE race_id IS NOT NULL
    GROUP BY collector_id, file_month, race_id
    HAVING bool_and(list = 'listed')
)
SELECT *, ((queue_no - 1) // 50 + 1)::INT AS batch_no FROM queued
