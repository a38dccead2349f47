SELECT strftime(first_day, '%Y-%m') AS file_month
FROM generate_series(DATE '2023-01-01', DATE '2026-12-01', INTERVAL 1 MONTH) AS t (first_day)
