-- uses: calendar_months
WITH open_months AS (
    SELECT min(file_month) AS next_month, count(*)::INT AS remaining_months
    FROM calendar_months
    ANTI JOIN entry_archive USING (file_month)
)
SELECT
    next_month,
    EXISTS (FROM checkpoint_saves WHERE file_month = next_month) AS resume,
    remaining_months,
    (SELECT count(*)::INT FROM calendar_months) AS total_months,
    (SELECT count(DISTINCT race_id) FROM entry_archive WHERE race_id <> '') AS stored_races
FROM open_months
