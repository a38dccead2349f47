-- uses: checkpoint_items, month_coverage, partial_csv_restore
WITH races AS (
    SELECT
        collector_id,
        file_month,
        race_id,
        min(pos) FILTER (list = 'listed') AS listed_at,
        min(pos) FILTER (list = 'done') AS done_at
    FROM checkpoint_items
    WHERE race_id IS NOT NULL
        AND file_month IN (SELECT file_month FROM month_coverage WHERE status = 'partial')
    GROUP BY ALL
),
whole AS (
    SELECT collector_id, file_month, race_id, true AS has_rows
    FROM partial_csv_restore
    JOIN (SELECT DISTINCT file_id, line_no, collector_id FROM partial_lines) USING (file_id, line_no)
    GROUP BY ALL
    HAVING count(DISTINCT waku) = 6
),
judged AS (
    SELECT *, done_at IS NOT NULL AND has_rows IS NOT NULL AS done
    FROM races
    LEFT JOIN whole USING (collector_id, file_month, race_id)
)
SELECT
    collector_id,
    file_month,
    race_id,
    if(listed_at IS NULL, NULL, row_number() OVER (save ORDER BY listed_at NULLS LAST)) AS list_pos,
    if(done, row_number() OVER (save ORDER BY done DESC, done_at), NULL) AS done_pos,
    if(done, 6, 0)::BIGINT AS n_rows,
    done_at IS NOT NULL AND NOT done AS reopened
FROM judged
WINDOW save AS (PARTITION BY collector_id, file_month)
