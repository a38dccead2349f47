-- uses: run_log_records
SELECT
    run_id,
    if(status = 'error', 'error', 'done') AS kind,
    replace(file_month, '-', '_') AS file_label,
    if(status = 'error', NULL, format('{:,}', race_count)) AS races_text,
    if(status = 'error', NULL, format('{:,}', row_count)) AS rows_text,
    if(status = 'error', error[1:300], NULL) AS error_excerpt,
    strftime(make_timestamp(epoch_us(ended_at)) + INTERVAL 9 HOUR, '%Y-%m-%d %H:%M JST') AS footer
FROM run_log_records
JOIN collector_runs USING (run_id)
WHERE step = 'end'
