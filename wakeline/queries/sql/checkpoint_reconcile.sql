-- uses: checkpoint_ledger, partial_csv_restore, valid_archive_rows
WITH stored_rows AS (
    SELECT file_month, race_id, waku FROM partial_csv_restore
    UNION
    SELECT file_month, race_id, waku FROM valid_archive_rows
),
races AS (
    SELECT file_month, race_id, coalesce(bool_or(done), false) AS done, count(waku)::INT AS lanes
    FROM checkpoint_ledger
    FULL JOIN stored_rows USING (file_month, race_id)
    GROUP BY file_month, race_id
)
SELECT
    file_month,
    race_id,
    if(done, if(lanes = 0, 'done_no_rows', 'done_short'), 'rows_not_done') AS issue,
    lanes
FROM races
WHERE file_month IN (SELECT file_month FROM checkpoint_ledger) AND if(done, lanes < 6, lanes > 0)
