-- uses: month_summary
WITH steps AS (
    SELECT *, 'start' AS step, 'running' AS status, started_at AS run_at FROM collector_runs
    UNION ALL
    SELECT
        *,
        'end',
        CASE
            WHEN file_month NOT IN (SELECT file_month FROM month_summary) THEN 'error'
            WHEN exit_code = 0 THEN 'done'
            WHEN exit_code = 2 THEN 'running'
            ELSE 'error'
        END,
        ended_at
    FROM collector_runs
    WHERE ended_at IS NOT NULL
),
labelled AS (
    SELECT *, file_month[1:4] || '年' || file_month[6:]::INT || '月' AS target_month FROM steps
)
SELECT
    run_id,
    step,
    target_month || CASE
        WHEN step = 'start' THEN ' started'
        WHEN status = 'done' THEN ' complete'
        WHEN status = 'running' THEN ' stopped early'
        ELSE ' failed'
    END AS title,
    status,
    target_month,
    if(step = 'end' AND status <> 'error', race_count, 0) AS race_count,
    if(step = 'end' AND status <> 'error', row_count, 0) AS row_count,
    run_at,
    (round((epoch_us(run_at) - epoch_us(started_at)) / 6e6) / 10)::DECIMAL(12, 1) AS elapsed_min,
    if(step = 'end', coalesce(error_text[1:500], ''), '') AS error,
    nullif(repo_url, '') AS repo_url
FROM labelled
LEFT JOIN month_summary USING (file_month)
