-- uses: current_archive_rows
SELECT * EXCLUDE (row_id, saved_at) FROM current_archive_rows
