-- uses: calendar_months, month_progress
WITH months AS (
    SELECT
        file_month,
        CASE
            WHEN file_month IN (SELECT file_month FROM entry_archive) THEN 'complete'
            WHEN file_month IN (SELECT file_month FROM checkpoint_saves) THEN 'partial'
            ELSE 'missing'
        END AS status
    FROM calendar_months
)
SELECT file_month, status, remaining, status = 'complete' AND coalesce(remaining, 0) > 0 AS reopen
FROM months
LEFT JOIN month_progress USING (file_month)
