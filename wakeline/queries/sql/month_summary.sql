SELECT
    file_month,
    count(DISTINCT race_id) FILTER (race_id <> '') AS race_count,
    count(DISTINCT row_id) AS row_count,
    max(saved_at) AS last_saved_at
FROM entry_archive
GROUP BY file_month
