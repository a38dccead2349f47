-- uses: valid_archive_rows, calendar_months
WITH years AS (
    SELECT
        file_month[1:4]::INT AS file_year,
        (count(DISTINCT file_month) FILTER (race_id IS NOT NULL))::INT AS months_present,
        coalesce(string_agg(file_month[6:], '|' ORDER BY file_month) FILTER (race_id IS NULL), '')
            AS missing_months,
        count(race_id) AS row_count,
        count(DISTINCT race_id) AS race_count
    FROM calendar_months
    LEFT JOIN (SELECT DISTINCT file_month, race_id, waku FROM valid_archive_rows) USING (file_month)
    GROUP BY file_year
)
SELECT *, months_present = 12 AS written FROM years
